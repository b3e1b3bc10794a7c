import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from covary.functions import (
    compose_date, encode_flag, format_day, format_timestamp, normal_two_sided_p, parse_mdy, row_mean, t_two_sided_p,
)
from covary.functions.dates import month_spine


def test_parse_mdy_variants(spark):
    rows = [("1/2/19",), ("12/31/68",), ("1/1/69",), ("2/29/20",), ("2/30/20",), (" 3/4/21 ",), ("3/4/2021",), ("bad",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(parse_mdy("d")).collect()]
    assert got == [
        dt.date(2019, 1, 2), dt.date(2068, 12, 31), dt.date(1969, 1, 1), dt.date(2020, 2, 29),
        None, dt.date(2021, 3, 4), dt.date(2021, 3, 4), None, None,
    ]
    short = [r[0] for r in df.select(parse_mdy("d", four_digit_years=False)).collect()]
    assert short[6] is None and short[0] == dt.date(2019, 1, 2)


def test_parse_mdy_strict_raises(spark):
    df = spark.createDataFrame([("2/30/20",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_mdy("d", strict=True)).collect()


def test_compose_date_and_formats(spark):
    df = spark.createDataFrame([("2020-03", " 1 "), ("2020-02", " 30 "), ("2019-12", "x")], "m string, c string")
    assert [r[0] for r in df.select(compose_date("m", "c")).collect()] == [dt.date(2020, 3, 1), None, None]
    ts = spark.sql("select timestamp_ntz'2020-01-01 23:59:59.9995' as t, date'2020-01-02' as d")
    row = ts.select(format_timestamp("t"), format_day("d")).first()
    assert row[0] == "2020-01-01 23:59:59" and row[1] == "01/02/2020"


def test_row_mean_and_flag(spark):
    df = spark.createDataFrame(
        [(1.0, None, 3.0, "YES"), (None, None, None, "NO"), (float("nan"), 4.0, None, "yes"), (2.0, 2.0, 5.0, None)],
        "a double, b double, c double, f string",
    )
    got = df.select(row_mean("a", "b", "c"), encode_flag("f")).collect()
    assert [r[0] for r in got] == [2.0, None, 4.0, 3.0]
    assert [r[1] for r in got] == [1, 0, None, None]


def test_tail_probabilities(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (-2.0, 2.0), (None, 3.0)], "t double, dof double")
    got = [r[0] for r in df.select(t_two_sided_p(F.col("t"), F.col("dof"))).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-12)
    assert got[1] == pytest.approx(1 - 2 / math.sqrt(6), abs=1e-12)
    assert got[2] == pytest.approx(got[1], abs=1e-15)
    assert got[3] is None
    z = spark.createDataFrame([(1.96,)], "z double").select(normal_two_sided_p(F.col("z"))).first()[0]
    assert z == pytest.approx(0.0499957903, abs=1e-9)


def test_month_spine(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 1, 1), dt.date(2019, 4, 30)), (dt.date(2019, 1, 15), dt.date(2019, 3, 1)),
         (dt.date(2019, 5, 2), dt.date(2019, 5, 20)), (dt.date(2019, 6, 1), dt.date(2019, 5, 1))],
        "s date, e date",
    )
    got = [r[0] for r in df.select(month_spine("s", "e", 3)).collect()]
    assert got == [["2019-01", "2019-02", "2019-03"], ["2019-02", "2019-03"], [], []]


def test_preview_columns_relabels_and_falls_back(spark):
    from covary.operators.preview import preview_columns

    df = spark.createDataFrame([(1, "a", 2.0)], "area_id long, incident_category string, temp_avg double")
    assert preview_columns(df, ["temp_avg", "missing", "area_id"]).columns == ["Temp Avg", "Area Id"]
    assert preview_columns(df, ["missing"]).columns == ["Area Id", "Incident Category", "Temp Avg"]
    assert preview_columns(df).columns == ["Area Id", "Incident Category", "Temp Avg"]


def test_scrape_months_spans_incident_months(spark):
    import datetime as dt

    from covary.plans.pages import scrape_months

    # incident days and page addresses made up for the test
    incidents = spark.createDataFrame(
        [(1, dt.date(2020, 11, 20)), (1, dt.date(2021, 2, 1)), (1, None), (2, dt.date(2020, 5, 5)), (3, dt.date(2020, 1, 1))],
        "area_id long, incident_date date",
    )
    pages = spark.createDataFrame(
        [(1, "2020-12", "https://pages.invalid/a/2020-12"), (1, "2020-12", "https://pages.invalid/a/2020-12"),
         (2, "2020-05", "https://pages.invalid/b/2020-05")],
        "area_id long, month string, url string",
    )
    got = sorted(tuple(r) for r in scrape_months(incidents, pages).collect())
    assert got == [
        (1, "2020-11", "https://pages.invalid/a/2020-11", 0),
        (1, "2020-12", "https://pages.invalid/a/2020-12", 2),
        (1, "2021-01", "https://pages.invalid/a/2021-01", 0),
        (1, "2021-02", "https://pages.invalid/a/2021-02", 0),
        (2, "2020-05", "https://pages.invalid/b/2020-05", 1),
    ]
