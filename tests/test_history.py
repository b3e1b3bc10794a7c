"""Versions of the log over time, refreshes and tables published together, and exports converted to other formats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from covary.plans import history as H
from covary.session import job_output
from covary.sources.published import publish, read_published
from covary.sources.tables import load


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_versions_of_one_row_in_many_partitions(spark):
    rows = [(1, dt.datetime(2021, 1, 1) + dt.timedelta(hours=7 * k % 500), 1, None, None, f"{k}") for k in range(500)]
    logged = spark.createDataFrame(rows, "row_id long, data_as_of timestamp_ntz, area_id long, incident_datetime timestamp_ntz, incident_category string, resolution string")
    none = logged.limit(0).selectExpr("*", "data_as_of AS fetched_at", "1L AS fetch_id", "1L AS position")
    periods = sorted((r.valid_from, r.valid_to) for r in H.validity_periods(H.all_versions(logged.repartition(9), none)).collect())
    assert [end for _, end in periods] == [start for start, _ in periods[1:]] + [None]


def test_a_publication_that_stops_halfway_stays_hidden(spark, tmp_path):
    folder, one = str(tmp_path), spark.range(3).withColumn("x", F.lit(0.5))
    assert publish(spark, folder, {"a": one, "b": one}) == 1
    assert publish(spark, folder, {"a": one.repartition(3), "b": one}) == 1
    halfway = one.withColumn("x", F.when(F.rand() < 2, F.raise_error(F.lit("made up for the test"))).cast("double"))
    with pytest.raises(Exception, match="made up"):
        publish(spark, folder, {"a": spark.range(9), "b": halfway})
    assert (read_published(spark, folder, "a").count(), read_published(spark, folder, "b").count()) == (3, 3)
    assert publish(spark, folder, {"a": spark.range(9)}) == 2 and read_published(spark, folder, "a").count() == 9
    with pytest.raises(ValueError, match="no table b"):
        read_published(spark, folder, "b")


ODD_TEXTS = ["YES", "null", "~", "007", "1.50", "", None, " outer ", 'a "quote", comma', "two\r\nlines\n", "- x: {y}", "Größe 東京 🦊", "a: b # c", "\\N", "\t", "x" * 5000]
