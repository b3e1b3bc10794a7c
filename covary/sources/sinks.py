"""Writers for CSV, JSON Lines and YAML that read back to the same values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covary.functions.columns import nan_to_null

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # an explicit null marker keeps NULL apart from empty text ("")
    "nullValue": "\\N",
}


def _nan_free(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, overwriting; quotes, commas, line breaks and outer spaces survive. NaN is written as empty."""
    _nan_free(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def _iso_timestamp(c: str):
    """ISO-8601 text without zone; the fraction of a second only when non-zero, trailing zeros cut."""
    frac = F.regexp_replace(F.date_format(F.col(c), "SSSSSS"), "0+$", "")
    base = F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """JSON Lines with every field present (null written as null), ISO dates and times.

    Every line repeats the names of all fields, so ``compression="gzip"`` makes the files of large tables many times smaller.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(_iso_timestamp(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false").json(path, compression=compression)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by :func:`write_json` back to ``schema``'s types."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)) else f.dataType)
            for f in schema.fields
        ]
    )
    raw = spark.read.schema(text_schema).json(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v]
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _yaml_items(batches):
    for pdf in batches:
        texts = []
        for rec in pdf.to_dict("records"):
            item = {k: _plain(v) for k, v in rec.items()}
            texts.append(yaml.safe_dump([item], default_flow_style=False, allow_unicode=True, sort_keys=False).rstrip("\n"))
        yield pd.DataFrame({"value": texts})


def write_yaml(df: DataFrame, path: str) -> None:
    """YAML: every part file is one valid sequence of mappings, one mapping per row.

    Strings that a YAML reader would turn into booleans or numbers (YES, NO,
    '1/2/19' stays plain as it is already text) are quoted by the dumper; NaN
    becomes null.
    """
    _nan_free(df).mapInPandas(_yaml_items, "value string").write.mode("overwrite").text(path)


def _yaml_rows(schema_names):
    def load(batches):
        for pdf in batches:
            # only the first mapping of a file still has its dash
            rows = [yaml.safe_load(text if text.startswith("- ") else f"- {text}")[0] for text in pdf["value"]]
            yield pd.DataFrame(rows, columns=schema_names)

    return load


def read_yaml(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load the YAML part files back into rows of ``schema``.

    Lines inside a mapping are indented, so a dash that starts a line starts a mapping: large files are split between
    tasks there, and no task holds a whole file as one text.
    """
    mappings = spark.read.text(path, lineSep="\n- ")
    return mappings.mapInPandas(_yaml_rows([f.name for f in schema.fields]), schema)


WRITERS = {".csv": write_csv, ".json": write_json, ".yaml": write_yaml}
READERS = {".csv": read_csv, ".json": read_json, ".yaml": read_yaml}


def _by_extension(known: dict, path: str):
    for extension, action in known.items():
        if path.rstrip("/").endswith(extension):
            return action
    raise ValueError(f"unknown format: {path} ends in none of {', '.join(known)}")


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` in the format that the extension of ``path`` names (.csv, .json or .yaml), overwriting."""
    _by_extension(WRITERS, path)(df, path)


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that :func:`save_table` wrote, by the extension of ``path``."""
    return _by_extension(READERS, path)(spark, path, schema)
