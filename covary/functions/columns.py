"""Small row-level column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and aggregates skip it (``NaN > 65`` is true in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def row_mean(*cols: Column | str) -> Column:
    """Mean of the non-null values among ``cols`` (NaN counts as null); NULL when all are missing."""
    clean = [nan_to_null(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in clean), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in clean), F.lit(0))
    return F.when(present > 0, total / present)


def encode_flag(c: Column | str, yes: str = "YES", no: str = "NO") -> Column:
    """1 for exactly ``yes``, 0 for exactly ``no``, NULL for anything else."""
    c = _col(c)
    return F.when(c == F.lit(yes), F.lit(1)).when(c == F.lit(no), F.lit(0))
