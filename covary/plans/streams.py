"""Jobs running the incremental versions to completion over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covary import session as S
from covary.streaming import incremental as INC


def run_stream_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return INC.stream_daily_counts(spark, base_dir, S.job_output(spark, "stream_daily_counts", base_dir))


def run_stream_current_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return INC.stream_current_incidents(spark, base_dir, S.job_output(spark, "stream_current_incidents", base_dir))


def run_stream_land_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return INC.stream_land_feed(spark, base_dir, S.job_output(spark, "stream_land_feed", base_dir))
