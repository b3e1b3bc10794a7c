"""Which documents a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by the checksum of its doc_id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def may_learn(doc_id: Column) -> Column:
    return doc_id.isNotNull() & ~held_out(doc_id)


def bounded_sample(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each value of ``label``, by a hash of doc_id, and each value's sampled share.

    The share follows from a count of all rows, so the size of the sample doesn't grow with the table.
    """
    share = {r[0]: min(1.0, most / r[1]) for r in rows.groupBy(label).count().collect()}
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    chosen = F.lit(False)
    for value, part in share.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < part))
    return rows.where(chosen), share
