"""Paging, exact sampling, stacking and display relabelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_rows(df: DataFrame, order: Sequence[str], offset: int = 0, limit: int = 10) -> DataFrame:
    """``limit`` rows after skipping ``offset`` in the given total order, with 1-based ``pos``.

    Planned as a top-(offset + limit) sort: every task keeps only that many
    rows, so the whole table is never sorted in one place.
    """
    top = df.orderBy(*order).limit(offset + limit)
    # the few kept rows get their positions in one small task
    from pyspark.sql import Window

    ranked = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("pos") > offset)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed.

    Every row gets a pseudo-random key from a hash of the seed and its values;
    the n smallest keys win.  The key does not depend on partitioning, and the
    top-n sort keeps at most n rows per task.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_key", key).orderBy("_key").limit(n).drop("_key")


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Stack batches by column name; missing columns become NULL, duplicates stay."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def title_case(name: str) -> str:
    """Display label of a snake_case column name: ``incident_date`` -> ``Incident Date``."""
    return name.replace("_", " ").title()


def preview_columns(df: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
    """The requested columns that exist (all when none are given), relabelled in title case."""
    cols = [c for c in (wanted or df.columns) if c in df.columns] or list(df.columns)
    return df.select(*[F.col(c).alias(title_case(c)) for c in cols])
