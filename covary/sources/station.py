"""Land and audit the station export (daily series A)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covary.functions.columns import nan_to_null
from covary.functions.dates import parse_mdy

SPAN_START = dt.date(2019, 1, 1)
SPAN_END = dt.date(2021, 1, 31)


def _rain(c: str = "RAIN"):
    """YES or NO after trimming outer white space and upper-casing; anything else NULL."""
    norm = F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(norm.isin("YES", "NO"), norm)


def conform_station(station: DataFrame) -> DataFrame:
    """Typed station rows with a ``_problem`` column naming why a row is quarantined (NULL when clean).

    Dates must be ``M/D/YY`` (years 00-68 are 20xx); the rain flag is
    normalised; NaN readings become NULL.
    """
    day = parse_mdy("DATE", four_digit_years=False)
    rain = _rain()
    problem = (
        F.when(day.isNull(), F.lit("unparseable date"))
        .when(rain.isNull() & F.col("RAIN").isNotNull(), F.lit("invalid rain flag"))
    )
    return station.select(
        "area_id",
        F.col("STATION").alias("station"),
        day.alias("day"),
        nan_to_null("PRCP").alias("prcp"),
        rain.alias("rain"),
        nan_to_null("TAVG").alias("tavg"),
        nan_to_null("TMAX").alias("tmax"),
        nan_to_null("TMIN").alias("tmin"),
        problem.alias("_problem"),
        F.struct(*[F.col(c) for c in station.columns]).alias("_raw"),
    )


LANDED_COLUMNS = ["area_id", "station", "day", "prcp", "rain", "tavg", "tmax", "tmin"]


def landed_rows(conformed: DataFrame) -> DataFrame:
    """Rows with a parsed day; a row with an invalid flag is kept with rain NULL (and also quarantined)."""
    return conformed.where(F.col("day").isNotNull()).select(*LANDED_COLUMNS)


def quarantined_rows(conformed: DataFrame) -> DataFrame:
    """Raw rows with an unparseable date or an invalid rain flag, and the reason."""
    return conformed.where(F.col("_problem").isNotNull()).select("_raw.*", F.col("_problem").alias("problem"))


def station_audit(station: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Per area: rows, days of the span without a row, repeated days, bad flags, missing TAVG, flag conflicts.

    Missing days are counted as span length minus distinct days present in the
    span, so no calendar is materialised.
    """
    day = parse_mdy("DATE", four_digit_years=False)
    rain = F.upper(F.regexp_replace(F.col("RAIN"), r"^\s+|\s+$", ""))
    rows = station.select(
        "area_id",
        day.alias("day"),
        (~F.coalesce(F.col("RAIN").isin("YES", "NO"), F.lit(False))).alias("_bad"),
        (F.col("TAVG").isNull() | F.isnan("TAVG")).alias("_no_tavg"),
        (((rain == "YES") & (F.col("PRCP") == 0)) | ((rain == "NO") & (F.col("PRCP") > 0))).alias("_conflict"),
    )
    per_day = rows.where(F.col("day").isNotNull()).groupBy("area_id", "day").agg(F.count(F.lit(1)).alias("_k"))
    span_days = (end - start).days + 1
    in_span = F.col("day").between(F.lit(start), F.lit(end))
    days = per_day.groupBy("area_id").agg(
        F.count(F.when(in_span, 1)).alias("_present"),
        F.count(F.when(F.col("_k") >= 2, 1)).alias("repeated_days"),
    )
    totals = rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_rain"),
        F.count(F.when(F.col("_no_tavg"), 1)).alias("missing_tavg"),
        F.count(F.when(F.coalesce(F.col("_conflict"), F.lit(False)), 1)).alias("conflicts"),
    )
    return totals.join(days, "area_id", "left").select(
        "area_id",
        "rows",
        (F.lit(span_days) - F.coalesce(F.col("_present"), F.lit(0))).cast("long").alias("missing_days"),
        F.coalesce(F.col("repeated_days"), F.lit(0)).cast("long").alias("repeated_days"),
        "bad_rain",
        "missing_tavg",
        "conflicts",
    )
