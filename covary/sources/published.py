"""Several tables published together as one version, which readers see whole or not at all.

A version's tables are written to a folder of their own.  Only then a row for each of them joins the list of versions, all in one small
file, which Spark commits at once.  A run that stops before leaves the version before in place.  Tables equal to those of the newest version
make no new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long, name string, path string, rows long, mark string"


def content_mark(df: DataFrame) -> tuple[int, str]:
    """Number of rows, and a mark that tells apart tables with different rows, in whatever order they come.

    Fractions count to nine digits, as sums may come out a little differently in another order.
    """
    row = F.xxhash64(*[F.format_string("%.9e", c) if kind == "double" else F.col(c) for c, kind in df.dtypes])
    seen = df.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(k), row).cast("decimal(20,0)")) for k in range(2)]).first()
    return seen[0], f"{seen[1]}:{seen[2]}:{','.join(f'{n} {t}' for n, t in df.dtypes)}"


def _newest(versions: DataFrame) -> dict[str, tuple]:
    last = versions.agg(F.max("version")).first()[0]
    return {} if last is None else {r.name: r for r in versions.where(F.col("version") == last).collect()}


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> int:
    """Publish ``tables`` as the newest version of ``folder`` and return its number; the old one if nothing has changed.

    The tables are read twice, so they should be materialised.
    """
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{folder}/versions")  # there is none before the first run
    before = _newest(spark.read.schema(VERSIONS).parquet(f"{folder}/versions"))
    marks = {name: content_mark(df) for name, df in tables.items()}
    if before and {name: (r.rows, r.mark) for name, r in before.items()} == marks:
        return next(iter(before.values())).version
    version = max((r.version for r in before.values()), default=0) + 1
    rows = []
    for name, df in tables.items():
        path = f"{folder}/tables/{version}-{uuid.uuid4().hex[:8]}/{name}"
        df.write.parquet(path)
        rows.append((version, name, path, *marks[name]))
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return version


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete version of ``folder``."""
    found = _newest(spark.read.schema(VERSIONS).parquet(f"{folder}/versions"))
    if name not in found:
        raise ValueError(f"{folder} has no table {name} in its newest version")
    return spark.read.parquet(found[name].path)
