"""Approximate queries within their error bounds, and the feed scan against a plain walk of the fetch log."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from covary.operators import panel as P
from covary.operators import ranks as R
from covary.operators import summaries as SM
from covary.plans import analysis as A
from covary.sources.tables import load


def test_approximations(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    incidents = load(spark, base, "incident_reports")
    est = SM.approx_distinct_reports(incidents).alias("e")
    exact = incidents.where("incident_date is not null").groupBy("area_id", F.col("incident_date").alias("day")).agg(
        F.countDistinct("incident_id").alias("exact")
    )
    joined = est.join(exact, ["area_id", "day"]).toPandas()
    close = (joined["distinct_reports"] - joined["exact"]).abs() <= 0.05 * joined["exact"]
    assert close.mean() >= 0.95 and (joined["distinct_reports"] <= joined["rows"]).all()

    counts = P.daily_counts(incidents).toPandas()
    q = {r.area_id: r for r in SM.event_count_quantiles(P.daily_counts(incidents)).collect()}
    for area, g in counts.groupby("area_id"):
        v = g["event_count"].to_numpy()
        for frac, got in ((0.1, q[area].p10), (0.5, q[area].p50), (0.9, q[area].p90)):
            below, upto = (v < got).mean(), (v <= got).mean()
            assert below - 0.01 <= frac <= upto + 0.01

    panel = A.materialised_panel(spark, base)
    exact_rho = R.spearman(panel, "event_count", "reading", by=()).first()
    approx_rho = R.approx_spearman(panel, "event_count", "reading").first()
    assert approx_rho.n == exact_rho.n
    assert approx_rho.statistic == pytest.approx(exact_rho.statistic, abs=0.005)


def walk(feed: pd.DataFrame):
    """Follow each area's scan through the fetch log one offset at a time."""
    out = {}
    for area, g in feed.groupby("area_id"):
        ok = g[g["status_code"] == 200].sort_values(["fetched_at", "fetch_id"])
        latest = ok.groupby("request_offset").tail(1).set_index("request_offset")
        off, pages, records, complete = 0, 0, [], False
        while off in latest.index:
            body = json.loads(latest.loc[off, "body"])
            pages += 1
            if not body:
                complete = True
                break
            records += [(off, i, r) for i, r in enumerate(body)]
            off += len(body)
        out[area] = (None if complete else off, complete, pages, records)
    return out


def test_trend_band_width_matches_standard_error(spark, data_dir):
    """Half the band is within 30% of 1.96 standard errors of the fitted mean at every grid point."""
    import math

    from covary.operators import trend as TR
    from covary.plans import analysis as A

    panel = A.materialised_panel(spark, os.path.join(data_dir, "sf0.01"))
    rows = panel.where("reading is not null").selectExpr("area_id", "year(day) as year", "reading", "event_count").toPandas()
    band = TR.trend_band(panel, seed=20190101).toPandas()
    assert len(band) > 0 and (band.groupby(["area_id", "year"]).size() == 100).all()
    for (area, year), g in band.groupby(["area_id", "year"]):
        pts = rows[(rows.area_id == area) & (rows.year == year)]
        x, y = pts.reading.to_numpy(dtype=float), pts.event_count.to_numpy(dtype=float)
        n = len(x)
        sxx = ((x - x.mean()) ** 2).sum()
        slope = ((x - x.mean()) * (y - y.mean())).sum() / sxx
        resid = y - (y.mean() + slope * (x - x.mean()))
        s = math.sqrt((resid ** 2).sum() / (n - 2))
        assert g.x.min() == pytest.approx(x.min()) and g.x.max() == pytest.approx(x.max())
        assert (g.lower <= g.fit).all() and (g.fit <= g.upper).all()
        se = s * ((1 / n + (g.x - x.mean()) ** 2 / sxx) ** 0.5)
        half = (g.upper - g.lower) / 2
        assert ((half - 1.96 * se).abs() <= 0.3 * 1.96 * se).all(), (area, year)


def test_rank_tests_of_the_report_match_numpy(spark, data_dir):
    panel = A.materialised_panel(spark, os.path.join(data_dir, "sf0.01"))
    report = {(r.area_id, r.test): r for r in A.analysis_report(panel).collect()}
    for area, rows in panel.toPandas().groupby("area_id"):
        for other in ("reading", "flag"):
            pairs = rows[["event_count", other]].dropna()
            x, y = pairs["event_count"].rank(), pairs[other].rank()
            dx, dy = (np.sign(v.to_numpy()[:, None] - v.to_numpy()[None, :]) for v in (x, y))
            tau = (dx * dy).sum() / np.sqrt((dx**2).sum() * (dy**2).sum())
            for test, value in (("kendall", tau), ("spearman", x.corr(y))):
                found = report[area, test + ("_flag" if other == "flag" else "")]
                assert found.n == len(pairs) and found.statistic == pytest.approx(value, abs=1e-9)
