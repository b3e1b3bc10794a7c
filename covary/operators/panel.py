"""Align the incident log and the two daily series into one row per area and day.

The incident log is the only large input.  It is reduced to daily counts
first (a partial aggregate on every map task, then one shuffle of small
counts), and only then joined to the series, whose size is bounded by the
calendar.  Catalyst does not push an aggregate below a join on its own, so
the operator is written in this order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covary.functions.columns import nan_to_null, row_mean
from covary.functions.dates import parse_mdy

DAY_KEYS = ["area_id", "day"]


def daily_counts(incidents: DataFrame, by: Sequence[str] = (), date_col: str = "incident_date") -> DataFrame:
    """Rows per area (and ``by`` keys) and day; rows without a date are dropped.

    Counts rows, not distinct reports, so repeats and re-versioned rows count.
    """
    return (
        incidents.where(F.col(date_col).isNotNull())
        .groupBy("area_id", *by, F.col(date_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def station_day(station: DataFrame) -> DataFrame:
    """The station export's rows with their ``M/D/YY`` day; rows whose DATE does not parse drop out."""
    return station.withColumn("day", parse_mdy("DATE", four_digit_years=False)).where(F.col("day").isNotNull())


def series_a(station: DataFrame) -> DataFrame:
    """Series A: the rain flag as given and the average temperature (NaN as NULL) per station day."""
    return station_day(station).select(
        "area_id", "day", F.col("RAIN").alias("flag"), nan_to_null("TAVG").alias("reading_a")
    )


def series_b(ingested: DataFrame) -> DataFrame:
    """Series B: the scraped average temperature per day."""
    return ingested.select("area_id", F.col("date").alias("day"), F.col("temp_avg").alias("reading_b"))


def select_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the listed columns under new names: ``[(new, old), ...]``."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping])


def left_join_daily(left: DataFrame, right: DataFrame, keys: Sequence[str] = DAY_KEYS) -> DataFrame:
    """Left equi-join on the day keys: no match gives NULLs, k matches give k rows."""
    return left.join(right, list(keys), "left")


def daily_panel(
    incidents: DataFrame,
    station: DataFrame,
    ingested_pages: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """The daily panel: event count, rain flag, both readings and their mean.

    One row per area (and ``by`` keys) and day with incidents, times the
    matching rows of each series.  ``reading`` is the mean of the non-null
    readings.  Days without incidents get no row.
    """
    counts = daily_counts(incidents, by)
    joined = left_join_daily(left_join_daily(counts, series_a(station)), series_b(ingested_pages))
    return joined.select(
        "area_id",
        *by,
        "day",
        "event_count",
        "flag",
        "reading_a",
        "reading_b",
        row_mean("reading_a", "reading_b").alias("reading"),
    )
