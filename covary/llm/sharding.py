"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a 64-bit hash.  A directory holds one slot for each
prefix of the longest length in use; a bucket that is larger than the limit, and only such a one, is
split on its next bit, so several slots may lead to one shard.  Equal rows share their hash and can't be
split by bits: when together they exceed the limit they get overflow pages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covary.llm.storage import free_names, stored

SHARD_BYTES = 64 << 20
#: Bits of the hash that are tried at once.
STRIDE = 12


def text_bytes() -> Column:
    """UTF-8 bytes of the column ``text``; a null has none."""
    return F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")


def _prefix(key: Column, bits: Column) -> Column:
    """The leading ``bits`` of a 64-bit key; 0 for no bits."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (64 - bits).cast("int"))
    )


def _leaves(units: DataFrame, limit: int) -> DataFrame:
    """Buckets (bits, prefix, n_bytes) that fit the limit and whose parent doesn't; ``units`` has key and n_bytes."""
    found, tried, start = None, units, 0
    while True:
        end = min(start + STRIDE, 64)
        fine = tried.groupBy(_prefix(F.col("key"), F.lit(end)).alias("fine")).agg(F.sum("n_bytes").alias("n_bytes"))
        nodes = (
            fine.withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(end))))
            .groupBy("bits", F.when(F.lit(end) == F.col("bits"), F.col("fine")).otherwise(
                F.when(F.col("bits") == 0, F.lit(0).cast("long")).otherwise(
                    F.call_function("shiftrightunsigned", F.col("fine"), (F.lit(end) - F.col("bits")).cast("int")))
            ).alias("prefix"))
            .agg(F.sum("n_bytes").alias("n_bytes"))
        )
        nodes = stored(nodes, "buckets")
        large = nodes.where(F.col("n_bytes") > limit)
        parents = large.select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        fitting = nodes.where(F.col("n_bytes") <= limit).withColumn("parent", F.shiftrightunsigned("prefix", 1))
        split = fitting.join(parents, ["bits", "parent"], "left_semi")
        whole = fitting.where("bits = 0")
        here = split.unionByName(whole).select("bits", "prefix", "n_bytes")
        found = here if found is None else found.unionByName(here)
        left = large.where(F.col("bits") == end).select(F.col("prefix").alias("open"))
        if end == 64 or left.isEmpty():
            return found
        tried = tried.join(left, _prefix(F.col("key"), F.lit(end)) == left["open"], "left_semi")
        start = end


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``documents`` with two more columns: shard (its name) and shard_bits (hash bits it is split on).

    The texts of a shard take ``limit`` bytes or less; only a text that is larger by itself has a
    larger shard, alone.  Null and empty texts take no bytes.  Columns of the input named shard or
    shard_bits are replaced, all others stay.  An empty table has no shards.  Overflow pages are numbered
    within the partitions of the input, which should therefore be a stored table.
    """
    key_, slot_, shard_, bits_, alone_, part_ = free_names(documents, "_key", "_slot", "_shard", "_bits", "_alone", "_part")
    key = F.xxhash64(F.col("doc_id"), F.col("text").cast("string"))
    units = stored(
        documents.select(key.alias("key"), text_bytes().alias("n_bytes"))
        .groupBy("key").agg(F.sum("n_bytes").alias("n_bytes")), "hashes",
    )
    buckets = stored(_leaves(units.where(F.col("n_bytes") <= limit), limit), "shards")
    depth = buckets.agg(F.max("bits")).first()[0] or 0
    slots = F.call_function("shiftleft", F.lit(1).cast("long"), (F.lit(depth) - F.col("bits")).cast("int"))
    first = F.call_function("shiftleft", F.col("prefix"), (F.lit(depth) - F.col("bits")).cast("int"))
    name = F.when(F.col("bits") == 0, "all").otherwise(F.lpad(F.bin("prefix"), F.col("bits"), F.lit("0")))
    directory = buckets.select(
        F.explode(F.sequence(first, first + slots - 1)).alias(slot_), name.alias(shard_), F.col("bits").alias(bits_)
    )
    own = [F.col(c) for c in documents.columns if c.lower() not in ("shard", "shard_bits")]
    kept = documents.select(*own, key.alias(key_))
    alone = units.where(F.col("n_bytes") > limit).select(F.col("key").alias(alone_))
    placed = kept.join(directory, _prefix(F.col(key_), F.lit(depth)) == F.col(slot_), "left")
    if alone.isEmpty():
        return placed.select(*own, F.col(shard_).alias("shard"), F.col(bits_).alias("shard_bits"))
    placed = placed.join(alone, F.col(key_) == F.col(alone_), "left_anti")
    equal = kept.join(alone, F.col(key_) == F.col(alone_), "left_semi").withColumn(part_, F.spark_partition_id())
    order = Window.partitionBy(key_, part_).orderBy(key_)
    page = F.floor((F.row_number().over(order) - 1) / F.greatest(F.floor(F.lit(limit) / text_bytes()), F.lit(1)))
    pages = equal.select(
        *own, F.concat_ws("-", F.lit("equal"), F.hex(key_), part_, page).alias("shard"), F.lit(64).alias("shard_bits")
    )
    return placed.select(*own, F.col(shard_).alias("shard"), F.col(bits_).alias("shard_bits")).unionByName(pages)


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write one folder for each shard under ``path``."""
    sharded = assign_shards(documents, limit)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def run_assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and text size of every document of the ``documents`` table."""
    sharded = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return sharded.select("doc_id", "shard", "shard_bits", text_bytes().alias("n_bytes"))
