"""Reduce versioned rows to their current state and merge new versions in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_COLUMNS = [
    "row_id", "incident_id", "area_id", "incident_datetime", "incident_code",
    "incident_category", "resolution", "data_as_of",
]


def latest_version(df: DataFrame, key: Sequence[str], version: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (ties: any; NULL is least).

    A ``max_by`` aggregate, combined map-side, so a key with many versions
    never gathers its rows in one place.
    """
    others = [c for c in columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(version))
    return df.groupBy(*key).agg(best.alias("_v")).select(*key, *[F.col("_v")[c].alias(c) for c in others]).select(*columns)


def current_incidents(incidents: DataFrame) -> DataFrame:
    """The latest version (greatest data_as_of) of every report row."""
    return latest_version(incidents, ["row_id"], "data_as_of", CURRENT_COLUMNS)


def upsert_by_version(existing: DataFrame, incoming: DataFrame, key: Sequence[str], version: str,
                      columns: Sequence[str], replaced: Sequence[str] = ()) -> DataFrame:
    """Merge ``incoming`` into ``existing``: newer versions replace, new keys are inserted.

    Each side may hold many versions of a key; its greatest one counts.  An
    incoming row wins only with a strictly greater version, so applying the
    same rows twice gives the same table.

    With ``replaced``, these columns of the existing row stay beside the merged
    one in a struct of that name, NULL for a new key: the table before and after
    the merge from one aggregation.
    """
    tagged = existing.select(*columns).withColumn("_new", F.lit(False)).unionByName(
        incoming.select(*columns).withColumn("_new", F.lit(True))
    )
    others = F.struct(*[F.col(c) for c in columns if c not in key])
    sides = tagged.groupBy(*key).agg(*[
        F.max_by(others, F.when(F.col("_new") == new, F.struct(version))).alias(side) for side, new in (("_e", False), ("_i", True))
    ])
    old, new = F.col("_e"), F.col("_i")
    newer = old.isNull() | (F.struct(new[version]) > F.struct(old[version]))
    beside = [F.when(old.isNotNull(), F.struct(*[old[c].alias(c) for c in replaced])).alias("replaced")] if replaced else []
    merged = sides.withColumn("_v", F.when(newer, new).otherwise(old))
    return merged.select(*[F.col(c) if c in key else F.col("_v")[c].alias(c) for c in columns], *beside)
