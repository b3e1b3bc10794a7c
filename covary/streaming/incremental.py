"""Incremental versions of the landing and counting jobs.

Inputs are read as file streams (new Parquet files of a table folder become
micro-batches).  State that must survive a restart lives in the query's
checkpoint folder; results go to tables that each micro-batch updates with
idempotent writes: batch ``b`` writes only its own ``batch_id=b`` folder,
replacing it on a replay, so a batch retried after a failure is written
exactly once.  Readers resolve the current value of a key as its latest
written version (merge on read), so a batch only writes the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from covary import session as S
from covary.operators import versions as V
from covary.schemas import FEED_PAGES, INCIDENT_REPORTS
from covary.sources import feed as FD
from covary.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table, one file or a folder of part files, read as a stream of its files.

    ``files_per_batch`` limits a micro-batch; by default it takes all files that are new.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(base_dir)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless the session chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_counts(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Per-area daily incident counts kept by a streaming aggregation without watermark.

    No row is ever dropped as late: a report for a day months back updates
    that day's count.  The state holds one counter per (area, day), bounded
    by the calendar.  Each batch writes the counts it changed.
    """
    S.tune(spark)
    _use_rocksdb(spark)
    src = table_stream(spark, base_dir, "incident_reports", INCIDENT_REPORTS)
    counts = src.where(F.col("incident_date").isNotNull()).groupBy("area_id", F.col("incident_date").alias("day")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    table = root + "/daily_counts"
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(table))
        .option("checkpointLocation", root + "/checkpoints/daily_counts")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_daily_counts(spark, table)


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts: each key's value from the latest batch that wrote it."""
    versions = spark.read.parquet(table)
    return versions.groupBy("area_id", "day").agg(F.max_by("event_count", "batch_id").cast("long").alias("event_count"))


def _latest_per_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = V.latest_version(batch, ["row_id"], "data_as_of", V.CURRENT_COLUMNS)
        latest.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def stream_current_incidents(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The latest version of every report row, from versions arriving in any order.

    Stateless: each micro-batch writes the newest version of each row it
    carries, and readers take the greatest data_as_of over all batches, so an
    older version arriving later never wins.  Unlike a streaming aggregate,
    nothing is kept per row_id between batches, so no state grows with the
    number of rows ever seen.
    """
    S.tune(spark)
    src = table_stream(spark, base_dir, "incident_reports", INCIDENT_REPORTS).select(*V.CURRENT_COLUMNS)
    table = root + "/current_incidents"
    q = (
        src.writeStream.foreachBatch(_latest_per_batch(table))
        .option("checkpointLocation", root + "/checkpoints/current_incidents")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_current_incidents(spark, table)


def read_current_incidents(spark: SparkSession, table: str) -> DataFrame:
    versions = spark.read.parquet(table)
    return V.latest_version(versions, ["row_id"], "data_as_of", V.CURRENT_COLUMNS)


LANDED_STREAM_COLUMNS = ["area_id", "row_id", "incident_id", "resolution", "data_as_of"]


def _land_batch_pages(root: str):
    """Per micro-batch: its best attempt per (area, offset) and that page's typed records.

    Only the batch is parsed, so the work of a batch does not grow with the
    history of the areas it touches.  Batch ``b`` writes its own folders,
    replaced on a replay.
    """
    pages_table = root + "/pages"
    records_table = root + "/records"

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = S.cut_lineage(FD.parse_bodies(FD.chosen_attempts(batch)))
        parsed.select("area_id", "request_offset", "fetched_at", "fetch_id", "n").write.mode("overwrite").parquet(
            f"{pages_table}/batch_id={batch_id}"
        )
        recs = parsed.select("area_id", "request_offset", "fetch_id", F.explode("records").alias("rec"))
        FD.typed_records(recs, keep=("request_offset", "fetch_id")).write.mode("overwrite").parquet(
            f"{records_table}/batch_id={batch_id}"
        )

    return land


def stream_land_feed(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Land feed fetch attempts as they arrive.

    Each micro-batch stores, for the offsets it fetched, its latest good
    attempt and that page's parsed records.  Reading the landed feed
    resolves the rest: per (area, offset) the latest-fetched attempt of all
    batches, the scan from offset 0 over those small page rows, and one
    version per report row from the records of the pages on the scan.  A
    late retry or re-fetch thus replaces an earlier choice, even when it
    changes where the scan goes next.
    """
    S.tune(spark)
    src = table_stream(spark, base_dir, "feed_pages", FEED_PAGES)
    q = (
        src.writeStream.foreachBatch(_land_batch_pages(root))
        .option("checkpointLocation", root + "/checkpoints/land_feed")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return read_landed_feed(spark, root)


def read_landed_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed from the pages and records of all micro-batches so far."""
    pages = spark.read.parquet(root + "/pages")
    best = F.max_by(F.struct("fetch_id", "n"), F.struct("fetched_at", "fetch_id"))
    chosen = pages.groupBy("area_id", "request_offset").agg(best.alias("_a")).select(
        "area_id", "request_offset", "_a.fetch_id", "_a.n"
    )
    path = S.cut_lineage(FD.scan_path(FD.scan_nodes(chosen)))
    on_path = chosen.join(path.withColumnRenamed("off", "request_offset"), ["area_id", "request_offset"], "left_semi")
    records = spark.read.parquet(root + "/records").join(
        on_path.select("area_id", "request_offset", "fetch_id"), ["area_id", "request_offset", "fetch_id"], "left_semi"
    )
    return FD.keep_latest_per_row(records).select(*LANDED_STREAM_COLUMNS)
