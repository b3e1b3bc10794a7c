"""The incident log over time: every version with its period of validity, and the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary import session as S
from covary.operators import panel as P
from covary.operators import versions as V
from covary.operators.ranks import least_above
from covary.plans import analysis as A
from covary.plans import feed as FJ
from covary.sources import feed as FD
from covary.sources.published import publish
from covary.sources.tables import load

HISTORY_COLUMNS = ["row_id", "valid_from", "valid_to", "area_id", "incident_datetime", "incident_category", "resolution"]
LOG_COLUMNS = [*V.CURRENT_COLUMNS, "incident_date"]
REFRESH_COLUMNS = ["n_before", "n_after", "statistic_before", "statistic_after", "p_value_before", "p_value_after"]


def all_versions(incidents: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of the log and typed feed records (with fetched_at, fetch_id and position) together, with their ``rank`` among equal versions.

    A row of the log goes before any record, and among records the last one fetched.
    """
    columns = ["row_id", "data_as_of", *HISTORY_COLUMNS[3:]]
    no_fetch = [F.lit(None).cast(t).alias(c) for c, t in (("fetched_at", "timestamp_ntz"), ("fetch_id", "long"), ("position", "long"))]
    logged = incidents.select(*columns, F.struct(F.lit(True).alias("logged"), *no_fetch).alias("rank"))
    fetched = F.struct(F.lit(False).alias("logged"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "fetch_id", "position")
    return logged.unionByName(records.select(*columns, fetched.alias("rank")))


def validity_periods(versions: DataFrame) -> DataFrame:
    """One row per row_id and data_as_of with the time from which and until which it was the current one (NULL: still is).

    No row's versions are gathered in one task, however many there are.
    """
    best = F.max_by(F.struct(*HISTORY_COLUMNS[3:]), "rank").alias("_v")
    one = versions.groupBy(F.struct("row_id").alias("_g"), F.col("data_as_of").alias("valid_from")).agg(best)
    return least_above(one, ["_g"], "valid_from", "valid_from", "valid_to", itself=False).select("_g.row_id", "valid_from", "valid_to", "_v.*")


def known_at(history: DataFrame, time: str) -> DataFrame:
    """The log as it was known at ``time``: at most one version of each row."""
    moment = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def run_incident_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep every version of every report row with its period of validity; versions without row_id or time go to quarantine."""
    root = S.job_output(spark, "incident_history", base_dir)
    _, parsed, path = FJ.scan(spark, base_dir)
    keep = ["fetched_at", "fetch_id", "position"]
    records = FD.typed_records(FD.path_records(parsed, path, keep[:2]), keep)
    versions = all_versions(load(spark, base_dir, "incident_reports"), records)
    dated = F.col("row_id").isNotNull() & F.col("data_as_of").isNotNull()
    versions.where(~dated).select("rank.*", *versions.columns[:-1]).write.mode("overwrite").parquet(root + "/quarantine")
    validity_periods(versions.where(dated)).write.mode("overwrite").parquet(root + "/history")
    return spark.read.parquet(root + "/history").select(*HISTORY_COLUMNS)


def refresh(before: DataFrame, after: DataFrame, station: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Panel and test results of the log ``after`` a refresh, and each result beside the one from the log ``before`` it.

    Both panels go through the battery together, as areas of their own.
    """
    panels = [P.daily_panel(log, station, pages).withColumn("side", F.lit(side)) for side, log in (("before", before), ("after", after))]
    both = S.cut_lineage(panels[0].unionByName(panels[1]))
    report = S.cut_lineage(A.analysis_report(both.withColumn("area_id", F.struct("area_id", "side"))).select("area_id.*", *A.BATTERY_COLUMNS[1:]))
    sides = [F.max(F.when(F.col("side") == c.rpartition("_")[2], F.col(c.rpartition("_")[0]))).alias(c) for c in REFRESH_COLUMNS]
    changes = report.groupBy("area_id", "test").agg(*sides)
    newer = F.col("side") == "after"
    return both.where(newer).drop("side"), report.where(newer).select(*A.BATTERY_COLUMNS), changes.select("area_id", "test", *REFRESH_COLUMNS)


def run_refresh(spark: SparkSession, base_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Nightly refresh: merge the fetched incidents into the log, rebuild the panel, rerun every test and compare the results.

    The refresh starts from ``log``, such as the one that the last refresh has published, or else from the incident table.  The merged log,
    the panel and the results are published together under the job's output folder (see :mod:`covary.sources.published`).
    """
    log = load(spark, base_dir, "incident_reports") if log is None else log
    landed = V.latest_version(FJ.land_feed(*FJ.scan(spark, base_dir)), ["row_id"], "data_as_of", LOG_COLUMNS)
    # one aggregation of the whole log gives it before and after the merge
    merged = S.cut_lineage(V.upsert_by_version(log, landed, ["row_id"], "data_as_of", LOG_COLUMNS, replaced=["area_id", "incident_date"]))
    before, after = merged.where("replaced IS NOT NULL").select("replaced.*"), merged.select(*LOG_COLUMNS)
    panel, results, changes = refresh(before, after, load(spark, base_dir, "station_daily"), S.cut_lineage(A.series_b_rows(spark, base_dir)))
    publish(spark, S.job_output(spark, "refresh_run", base_dir), {"log": after, "panel": panel, "results": results})
    return changes
