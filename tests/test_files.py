"""Export file parsing and the round-trip writers on rows built here."""

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import types as T

from covary import session as S
from covary.schemas import SERIES_B_COLUMNS, STATION_DAILY
from covary.sources import sinks as SK


def test_round_trips(spark, tmp_path):
    # made-up station rows with quotes, commas, outer spaces, NaN and nulls
    rows = [
        ("S1", 'NAME, WITH "QUOTES"', "1/2/19", 0.0, " NO", float("nan"), 60.0, 50.0, 1),
        ("S1", "LINE\nBREAK", "1/3/19", None, "YES", 55.5, 60.0, None, 1),
        ("S1", "LINE\nBREAK", "1/3/19", None, "YES", 55.5, 60.0, None, 1),
        ("S2", "", "12/31/68", 1.25, None, None, 61.0, 49.0, 2),
    ]
    df = spark.createDataFrame(rows, STATION_DAILY)
    expected = sorted(
        [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows], key=repr
    )
    SK.write_csv(df, str(tmp_path / "csv"))
    back = [tuple(r) for r in SK.read_csv(spark, str(tmp_path / "csv"), STATION_DAILY).collect()]
    assert sorted(back, key=repr) == expected
    SK.write_yaml(df, str(tmp_path / "yaml"))
    back = [tuple(r) for r in SK.read_yaml(spark, str(tmp_path / "yaml"), STATION_DAILY).collect()]
    assert sorted(back, key=repr) == expected


def test_json_round_trip(spark, tmp_path):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("d", T.DateType()), T.StructField("s", T.StringType()), T.StructField("b", T.BooleanType()),
    ])
    rows = [
        (1, dt.datetime(2020, 1, 1, 23, 59, 59, 999500), dt.date(2020, 1, 1), "x" * 5000, True),
        (2, dt.datetime(2020, 1, 2), None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    SK.write_json(df, str(tmp_path / "json"))
    text = "".join(p.read_text() for p in (tmp_path / "json").glob("part-*"))
    assert '"ts":"2020-01-01T23:59:59.9995"' in text and '"ts":"2020-01-02T00:00:00"' in text and '"d":null' in text
    back = sorted(tuple(r) for r in SK.read_json(spark, str(tmp_path / "json"), schema).collect())
    assert back == sorted(rows)


@pytest.mark.parametrize("extension", ["csv", "json", "yaml"])
def test_save_and_load_by_extension(spark, tmp_path, extension):
    df = spark.createDataFrame([(1, "a, b"), (2, None)], "id long, name string")
    SK.save_table(df, f"{tmp_path}/table.{extension}")
    assert sorted(SK.load_table(spark, f"{tmp_path}/table.{extension}", df.schema).collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        SK.save_table(df, f"{tmp_path}/table.txt")


def test_yaml_file_is_read_in_parts(spark, tmp_path):
    """Made-up notes with dashes at line starts, quotes and line breaks, in one file that several tasks read."""
    notes = ["- a\n- b: 1", "\n- ", "  x\n\n\n- y", "it's \"- z\"\n", "", None, "- ", "é - w", "NO", "long " * 40 + "\n- end"]
    df = spark.createDataFrame([(k, notes[k % len(notes)], [k, 2]) for k in range(600)], "id long, note string, parts array<long>")
    SK.write_yaml(df.coalesce(1), str(tmp_path / "yaml"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        back = SK.read_yaml(spark, str(tmp_path / "yaml"), df.schema)
        assert back.rdd.getNumPartitions() > 3
        assert sorted(back.collect()) == sorted(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
