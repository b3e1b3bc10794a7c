"""The panel and the moment-based tests on real tables, recomputed outside Spark."""

import math
import os

import duckdb
import numpy as np
import pytest

from covary.plans import analysis as A
from covary.plans import reference_sql as Q
from covary.plans.pages import run_ingest_monthly_pages


def _canon(rows):
    return sorted(
        (tuple(None if (isinstance(v, float) and math.isnan(v)) else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in rows),
        key=repr,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_panel_and_tests_match_duckdb(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    series_b = run_ingest_monthly_pages(spark, base).toPandas()
    con = duckdb.connect()
    for t in ["incident_reports", "station_daily"]:
        con.execute(f"create view {t} as select * from read_parquet('{base}/{t}.parquet')")
    con.register("series_b", series_b)
    want = con.execute(Q.DAILY_PANEL_SQL).fetchall()
    panel = A.build_panel(spark, base)
    got = [tuple(r) for r in panel.collect()]
    assert _canon(got) == _canon(want)

    pdf = panel.toPandas()
    for area, g in pdf.groupby("area_id"):
        pair = g.dropna(subset=["reading"])
        x, y = pair["reading"].to_numpy(float), pair["event_count"].to_numpy(float)
        r = np.corrcoef(x, y)[0, 1]
        row = [p for p in A.pearson(panel).collect() if p.area_id == area][0]
        assert row.n == len(x) and row.statistic == pytest.approx(r, abs=1e-10)
        yes = g.loc[g["flag"] == "YES", "event_count"].to_numpy(float)
        no = g.loc[g["flag"] == "NO", "event_count"].to_numpy(float)
        a, b = yes.var(ddof=1) / len(yes), no.var(ddof=1) / len(no)
        t = (yes.mean() - no.mean()) / math.sqrt(a + b)
        w = [p for p in A.ttest_welch(panel).collect() if p.area_id == area][0]
        assert w.statistic == pytest.approx(t, abs=1e-10)
        assert w.dof == pytest.approx((a + b) ** 2 / (a * a / (len(yes) - 1) + b * b / (len(no) - 1)), abs=1e-8)
