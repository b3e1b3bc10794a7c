"""Load the input tables of one dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covary.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``base_dir``; known tables get their declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
