"""Jobs over the incident log and the station export: projections, dates, versions, paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary import session as S
from covary.functions.columns import encode_flag, row_mean
from covary.functions.dates import format_day, format_timestamp, parse_mdy
from covary.operators import panel as P
from covary.operators import preview as PV
from covary.operators import ranks as R
from covary.operators import summaries as SM
from covary.operators import versions as V
from covary.operators.splits import filter_date_range
from covary.sources import station as ST
from covary.sources.tables import load, table_path

PAGE_OFFSET = 20
PAGE_LIMIT = 10
SAMPLE_SIZE = 100
SAMPLE_SEED = 42
# Columns of the incident log shown in a display preview, in display order;
# one name that the log does not have is skipped.
PREVIEW_WANTED = ["incident_datetime", "incident_category", "resolution", "police_district", "location", "area_id"]


def run_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.daily_counts(load(spark, base_dir, "incident_reports"))


def run_left_join_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = P.daily_counts(load(spark, base_dir, "incident_reports"))
    return P.left_join_daily(counts, P.series_a(load(spark, base_dir, "station_daily"))).select(
        "area_id", "day", "event_count", "flag", "reading_a"
    )


def run_select_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.select_rename(
        load(spark, base_dir, "station_daily"),
        [("area_id", "area_id"), ("Date", "DATE"), ("Rain", "RAIN"), ("reading", "TAVG")],
    )


def run_row_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "station_daily").select("STATION", "DATE", row_mean("TMAX", "TMIN", "TAVG").alias("mean_temp"))


def run_normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "station_daily").select("STATION", "DATE", parse_mdy("DATE").alias("day"))


def run_encode_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "station_daily").select("STATION", "DATE", "RAIN", encode_flag("RAIN").cast("int").alias("code"))


def run_format_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load(spark, base_dir, "incident_reports")
    return df.select(
        "row_id",
        format_timestamp("incident_datetime").alias("incident_datetime"),
        format_timestamp("report_datetime").alias("report_datetime"),
        format_timestamp("data_as_of").alias("data_as_of"),
        format_day("incident_date").alias("incident_date"),
    )


def run_filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents from 2020-03-01 through 2020-03-31, both days whole."""
    df = load(spark, base_dir, "incident_reports").select("row_id", "incident_datetime", "data_as_of")
    return filter_date_range(df, "incident_datetime", dt.date(2020, 3, 1), dt.date(2020, 3, 31))


def run_current_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.current_incidents(load(spark, base_dir, "incident_reports"))


def run_page_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows 21-30 of the incident log ordered by row_id, then data_as_of."""
    df = load(spark, base_dir, "incident_reports").select("row_id", "data_as_of", "resolution")
    return PV.page_rows(df, ["row_id", "data_as_of"], PAGE_OFFSET, PAGE_LIMIT).select("pos", "row_id", "data_as_of", "resolution")


def run_sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load(spark, base_dir, "incident_reports").select("row_id", "data_as_of")
    return PV.sample_rows(df, SAMPLE_SIZE, SAMPLE_SEED)


def run_average_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = P.daily_counts(load(spark, base_dir, "incident_reports"))
    return R.average_rank(counts, "event_count", by=("area_id",)).select("area_id", "day", "event_count", "rank")


def run_approx_distinct_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.approx_distinct_reports(load(spark, base_dir, "incident_reports"))


def run_event_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.event_count_quantiles(P.daily_counts(load(spark, base_dir, "incident_reports")))


def run_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["incident_reports", "feed_pages", "station_daily", "weather_pages", "export_files"]
    return SM.table_shape({n: spark.read.parquet(table_path(base_dir, n)) for n in names})


def run_station_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.station_audit(load(spark, base_dir, "station_daily"))


def run_land_station_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform the station export, write the clean table and the quarantine, return the clean rows."""
    root = S.job_output(spark, "land_station_export", base_dir)
    conformed = S.cut_lineage(ST.conform_station(load(spark, base_dir, "station_daily")))
    ST.quarantined_rows(conformed).write.mode("overwrite").parquet(root + "/quarantine")
    ST.landed_rows(conformed).write.mode("overwrite").partitionBy("area_id").parquet(root + "/station")
    landed = spark.read.parquet(root + "/station")
    return landed.select(F.col("area_id").cast("long").alias("area_id"), *ST.LANDED_COLUMNS[1:])



def run_preview_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident log as displayed: the preview columns it has, labelled in title case."""
    return PV.preview_columns(load(spark, base_dir, "incident_reports"), PREVIEW_WANTED)
