"""Row filters that split a measure into samples, and the event date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_flag(df: DataFrame, flag: str, measure: str, yes: str = "YES", no: str = "NO",
                  keys: tuple[str, ...] = ("area_id", "day")) -> DataFrame:
    """Rows whose flag is exactly ``yes`` or ``no`` (case-sensitive), labelled by sample."""
    return df.where(F.col(flag).isin(yes, no)).select(
        *keys, F.col(flag).alias("sample"), F.col(measure).alias("value")
    )


def split_by_threshold(df: DataFrame, column: str, measure: str, threshold: float,
                       keys: tuple[str, ...] = ("area_id", "day")) -> DataFrame:
    """'high' when ``column > threshold``, 'low' when ``<=``; NULL joins neither."""
    sample = F.when(F.col(column) > threshold, "high").when(F.col(column) <= threshold, "low")
    return df.select(*keys, sample.alias("sample"), F.col(measure).alias("value")).where(
        F.col("sample").isNotNull()
    )


def filter_date_range(df: DataFrame, ts_col: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows from the start of ``start`` through the end of ``end``, both optional.

    The end bound is half-open at the next midnight, so every fraction of the
    last second is kept.  Both bounds are literals, so the filter reaches the
    Parquet scan as a pushed predicate.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if end is not None:
        stop = end + dt.timedelta(days=1)
        cond = cond & (F.col(ts_col) < F.lit(f"{stop.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return df.where(cond)
