"""Jobs over the stored weather pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary import session as S
from covary.functions.dates import month_spine
from covary.sources import weather_pages as W
from covary.sources.html_tables import parse_pages
from covary.sources.tables import load


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    S.tune(spark)
    return parse_pages(load(spark, base_dir, "weather_pages"))


def run_extract_html_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the marked tables; pages without the marked element are listed as rejected."""
    parsed = S.cut_lineage(_parsed(spark, base_dir))
    W.rejected_pages(parsed).write.mode("overwrite").parquet(S.job_output(spark, "extract_html_tables", base_dir) + "/rejected")
    return W.extract_html_tables(parsed)


def run_zip_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.zip_by_position(_parsed(spark, base_dir))


def run_flatten_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.flatten_headers(_parsed(spark, base_dir))


def run_compose_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.compose_dates(_parsed(spark, base_dir))


def run_weather_page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.weather_page_audit(_parsed(spark, base_dir))


def run_ingest_monthly_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the daily series B, quarantine unusable pages, write the series table and return it."""
    root = S.job_output(spark, "ingest_monthly_pages", base_dir)
    parsed = S.cut_lineage(_parsed(spark, base_dir))
    W.rejected_pages(parsed).write.mode("overwrite").parquet(root + "/quarantine")
    W.ingest_monthly_pages(parsed).write.mode("overwrite").partitionBy("area_id").parquet(root + "/series_b")
    series = spark.read.parquet(root + "/series_b")
    return series.select(F.col("area_id").cast("long").alias("area_id"), "page_id", "date", *W.SERIES_B_COLUMNS)


def scrape_months(incidents: DataFrame, pages: DataFrame) -> DataFrame:
    """The monthly pages a scrape of each area fetches, against what is already stored.

    Per area with stored pages and dated incidents: one row per month start
    from the month of the first incident day through the last, labelled
    ``YYYY-MM``; ``url`` is the area's page address for that month (its stored
    addresses with the month label replaced); ``fetches`` counts the stored
    fetches of that month, so months with 0 still need a fetch.
    """
    span = incidents.where(F.col("incident_date").isNotNull()).groupBy("area_id").agg(
        F.min("incident_date").alias("_first"), F.max("incident_date").alias("_last")
    )
    base = pages.groupBy("area_id").agg(
        F.min(F.regexp_replace("url", r"\d{4}-\d{2}$", "")).alias("_base")
    )
    months = span.join(base, "area_id").select(
        "area_id", "_base", F.explode(month_spine(F.trunc("_first", "MM"), F.col("_last"))).alias("month")
    )
    stored = pages.groupBy("area_id", "month").agg(F.count(F.lit(1)).alias("fetches"))
    return months.join(stored, ["area_id", "month"], "left").select(
        "area_id",
        "month",
        F.concat("_base", "month").alias("url"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("long").alias("fetches"),
    )


def run_month_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month plan of a scrape per area: months spanned by its incidents, page address, stored fetches."""
    S.tune(spark)
    incidents = load(spark, base_dir, "incident_reports").select("area_id", "incident_date")
    pages = load(spark, base_dir, "weather_pages").select("area_id", "month", "url")
    return scrape_months(incidents, pages)
