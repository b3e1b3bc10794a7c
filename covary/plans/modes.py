"""The two fetching run modes: the default fetch-and-analyse run and the scrape preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary import session as S
from covary.functions.dates import month_spine
from covary.operators import panel as P
from covary.operators.preview import preview_columns
from covary.operators.versions import CURRENT_COLUMNS
from covary.plans import analysis as A
from covary.plans import feed as FJ
from covary.sources import feed as FD
from covary.sources import station as ST
from covary.sources.html_tables import parse_pages
from covary.sources.tables import load
from covary.sources.weather_pages import ingest_monthly_pages

RUN_START = dt.date(2019, 1, 1)
RUN_END = dt.date(2021, 1, 31)
PREVIEW_MONTHS = 5
PREVIEW_RECORDS = 150
PREVIEW_ROWS = 10


def run_fetch_and_analyze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default mode: land the feed and the scraped pages, save both series, then analyse.

    The landed feed is merged into the incident log (newer versions win, new
    reports are added); the panel is built from the merged log, the station
    series and the scraped series, and the test battery runs on it.  A report
    counts once, in its current version, on its incident_date; without a date
    it doesn't count, as in every panel.
    """
    S.tune(spark)
    root = S.job_output(spark, "fetch_and_analyze_run", base_dir)
    pages, parsed, path = FJ.scan(spark, base_dir)
    landed = FJ.land_feed(pages, parsed, path)
    landed.write.mode("overwrite").partitionBy("area_id").parquet(root + "/landed_feed")
    series_b = ingest_monthly_pages(S.cut_lineage(parse_pages(load(spark, base_dir, "weather_pages"))))
    series_b.write.mode("overwrite").partitionBy("area_id").parquet(root + "/series_b")
    station = load(spark, base_dir, "station_daily")
    ST.landed_rows(ST.conform_station(station)).write.mode("overwrite").partitionBy("area_id").parquet(root + "/series_a")

    incidents = load(spark, base_dir, "incident_reports")
    landed_back = spark.read.parquet(root + "/landed_feed")
    current = FJ.merge_landed(incidents, landed_back.select(*FD.LANDED_COLUMNS), [*CURRENT_COLUMNS, "incident_date"])
    panel = P.daily_panel(current, station, spark.read.parquet(root + "/series_b"))
    panel.write.mode("overwrite").partitionBy("area_id").parquet(root + "/panel")
    report = S.cut_lineage(A.analysis_report(A.read_panel(spark, root + "/panel")))
    A.write_report_files(A.report_lines(report), root + "/reports")
    return report.select(*A.BATTERY_COLUMNS)


def run_scrape_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scrape mode: the first five months of pages and the first 150 feed records per area.

    Writes a ten-row preview of each (columns relabelled for display) and
    returns the shape of each preview table per area.
    """
    S.tune(spark)
    root = S.job_output(spark, "scrape_preview", base_dir)
    pages = load(spark, base_dir, "weather_pages")
    months = pages.groupBy("area_id").agg(F.lit(1).alias("_one")).select(
        "area_id", F.explode(month_spine(F.lit(RUN_START), F.lit(RUN_END), PREVIEW_MONTHS)).alias("month")
    )
    first_months = pages.join(months, ["area_id", "month"], "left_semi")
    series_b = S.cut_lineage(ingest_monthly_pages(parse_pages(first_months)))

    _, parsed, path = FJ.scan(spark, base_dir)
    recs = FD.path_records(parsed, path)
    from pyspark.sql import Window

    order = Window.partitionBy("area_id").orderBy("request_offset", "position")
    first_records = FD.typed_records(recs.withColumn("_k", F.row_number().over(order)).where(F.col("_k") <= PREVIEW_RECORDS))
    first_records = S.cut_lineage(first_records)

    preview_columns(series_b.orderBy("area_id", "date").limit(PREVIEW_ROWS)).write.mode("overwrite").parquet(root + "/weather_preview")
    preview_columns(first_records.orderBy("area_id", "incident_datetime").limit(PREVIEW_ROWS)).write.mode("overwrite").parquet(root + "/incident_preview")

    def shape(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("area_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "area_id", "rows", F.lit(len(df.columns)).alias("columns")
        )

    return shape(series_b, "weather").unionByName(shape(first_records, "incidents"))
