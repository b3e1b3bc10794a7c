"""Summaries, splits, samples and reports of the jobs against pandas on the same panel."""

import csv
import io
import json
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from covary.plans import analysis as A
from covary.plans import tables as TJ
from covary.session import job_output
from covary.sources.tables import load


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def panel(spark, base):
    return A.materialised_panel(spark, base).toPandas()


def test_yearly_summary(spark, base, panel):
    found = {(r.area_id, r.year): r for r in A.run_yearly_summary(spark, base).collect()}
    groups = dict(list(panel.groupby(["area_id", pd.to_datetime(panel["day"]).dt.year])))
    assert set(found) == set(groups)
    for key, g in groups.items():
        r = found[key]
        assert (r.rows, r.events) == (len(g), g["event_count"].sum())
        assert (r.yes_rows, r.no_rows) == ((g["flag"] == "YES").sum(), (g["flag"] == "NO").sum())
        if g["reading"].notna().any():
            assert r.mean_reading == pytest.approx(g["reading"].mean())
        else:
            assert r.mean_reading is None


def test_series_agreement(spark, base, panel):
    both = panel.dropna(subset=["reading_a", "reading_b"])
    found = {r.area_id: r for r in A.run_series_agreement(spark, base).collect()}
    assert set(found) == set(both["area_id"])
    for area, g in both.groupby("area_id"):
        diff = g["reading_a"] - g["reading_b"]
        assert found[area].n == len(g)
        assert found[area].mean_diff == pytest.approx(diff.mean(), abs=1e-9)
        assert found[area].max_abs_diff == pytest.approx(diff.abs().max())
        assert found[area].r == pytest.approx(g["reading_a"].corr(g["reading_b"]), abs=1e-9)


def test_panel_coverage(spark, base, panel):
    found = {r.area_id: (r.event_days, r.panel_rows) for r in A.run_panel_coverage(spark, base).collect()}
    assert found == {area: (g["day"].nunique(), len(g)) for area, g in panel.groupby("area_id")}


def test_splits(spark, base, panel):
    rows = list(zip(panel["area_id"], panel["day"], panel["flag"], panel["reading"], panel["event_count"]))
    flags = Counter(tuple(r) for r in A.run_split_by_flag(spark, base).collect())
    assert flags == Counter((a, d, f, n) for a, d, f, _, n in rows if f in ("YES", "NO"))
    heat = Counter(tuple(r) for r in A.run_split_by_threshold(spark, base).collect())
    assert heat == Counter((a, d, "high" if x > 65 else "low", n) for a, d, _, x, n in rows if x == x and x is not None)


def test_sample_rows(spark, base):
    every = Counter(tuple(r) for r in load(spark, base, "incident_reports").select("row_id", "data_as_of").collect())
    first, second = (Counter(tuple(r) for r in TJ.run_sample_rows(spark, base).collect()) for _ in range(2))
    assert first == second and first <= every
    assert first.total() == min(TJ.SAMPLE_SIZE, every.total())


def test_written_report_holds_the_battery(spark, base):
    battery = {(r.area_id, r.test): r for r in A.run_analysis_report(spark, base).collect()}
    lines = {(r.area_id, r.family, r.line_no): r for r in A.run_write_report(spark, base).collect()}
    assert len(lines) == 16 * len(battery) // 9
    for area in {a for a, _ in battery}:
        for family, tests in A.FAMILIES:
            for k, test in enumerate(tests):
                place = k + 1
                if family != "spearmans_correlation":
                    place = 2 * k + 2
                    assert lines[area, family, place - 1].statistic is None
                line, result = lines[area, family, place], battery[area, test]
                for name in ("statistic", "p_value"):
                    assert (line[name] is None) == (result[name] is None)
                    assert line[name] is None or line[name] == pytest.approx(result[name], rel=1e-9, abs=1e-12)


def shape_of(path, content):
    """Format, records and field names of an export file, read without the library."""
    kind = re.search(r"\.(csv|json|yaml)$", path)
    if kind is None:
        return None, None, None
    if kind[1] == "csv":
        header, *rows = csv.reader(io.StringIO(content))
        return "csv", len(rows), set(header)
    if kind[1] == "json":
        value = json.loads(content)
        if isinstance(value, dict):
            return "json", len(next(iter(value.values()))), set(value)
        return "json", len(value), {k for record in value for k in record}
    return "yaml", len(re.findall(r"^- ", content, re.M)), set(re.findall(r"^(?:- |  )([A-Za-z_]+):", content, re.M))


def grouped_panel(panel, base, column, clean=lambda x: x):
    """Daily counts per area and value of an incident column beside the days' readings and flags."""
    log = pd.read_parquet(os.path.join(base, "incident_reports.parquet"), columns=["area_id", "incident_date", column])
    log = log.assign(of=clean(log[column]), day=pd.to_datetime(log["incident_date"])).dropna(subset=["of", "day", "area_id"])
    counts = log.groupby(["area_id", "of", "day"]).size().rename("events").reset_index()
    days = panel.assign(day=pd.to_datetime(panel["day"]))[["area_id", "day", "flag", "reading"]]
    return counts.merge(days, on=["area_id", "day"]).groupby(["area_id", "of"])


def test_category_pearson(spark, base, panel):
    found = {(r.area_id, r.category): r for r in A.run_category_pearson(spark, base).collect()}
    groups = dict(list(grouped_panel(panel, base, "incident_category", lambda c: c.str.strip().str.lower())))
    assert set(found) == set(groups)
    for key, g in groups.items():
        g = g.dropna(subset=["reading"])
        assert found[key].n == len(g)
        if len(g) < 3 or g["events"].nunique() == 1 or g["reading"].nunique() == 1:
            assert found[key].statistic is None
        else:
            assert found[key].statistic == pytest.approx(np.corrcoef(g["reading"].astype(float), g["events"])[0, 1], abs=1e-9)


def test_district_rain_welch(spark, base, panel):
    found = {(r.area_id, r.police_district): r for r in A.run_district_rain_welch(spark, base).collect()}
    groups = dict(list(grouped_panel(panel, base, "police_district")))
    assert set(found) == set(groups)
    for key, g in groups.items():
        yes, no = (g["events"][g["flag"] == flag] for flag in ("YES", "NO"))
        assert (found[key].n1, found[key].n2) == (len(yes), len(no))
        spread = yes.var() / max(len(yes), 1) + no.var() / max(len(no), 1)
        if min(len(yes), len(no)) < 2 or spread == 0:
            assert found[key].statistic is None
        else:
            assert found[key].statistic == pytest.approx((yes.mean() - no.mean()) / spread**0.5, abs=1e-9)


def test_analysis_run_writes_its_panel_and_tables(spark, base, panel):
    for _ in range(2):  # a rerun replaces all outputs
        rows = {(r.area_id, r.test): r for r in A.run_analyze(spark, base).collect()}
    assert len(rows) == 9 * panel["area_id"].nunique()
    root = job_output(spark, "analyze_run", base)
    assert A.read_panel(spark, root + "/panel").count() == len(panel)
    assert A.read_report_files(spark, root + "/reports").count() == 16 * len(rows) // 9
    totals = Counter(tuple(r) for r in spark.read.parquet(root + "/rain_totals").collect())
    assert totals == Counter(tuple(r) for r in A.run_totals_by_flag(spark, base).collect())
    years = pd.to_datetime(panel["day"]).dt.year
    assert spark.read.parquet(root + "/yearly_trends").count() == len(panel[panel["reading"].notna()].groupby(["area_id", years]))
