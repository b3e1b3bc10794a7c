"""Intermediate tables in the shared folder, and links joined to groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for more columns of ``df``, with underscores in front until none is taken, in whatever case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The table survives lost executors, cuts the lineage and is computed once however many steps read it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step of alternating stars: tie every neighbour to the least node around ``a``."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if large else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    out = tied.where("b > a" if large else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def groups_of(links: DataFrame) -> DataFrame:
    """Connected groups of ``links`` (a, b): one row (node, group) per linked node, group its least node.

    Large and small stars take turns until nothing changes; the number of turns grows with the
    logarithm of the longest chain, and no node's neighbours are gathered in one row.
    """
    now = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            )
        seen = state
        now = stored(_star(_star(now, True), False), "links")
