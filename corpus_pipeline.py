"""Training corpus from raw documents, in stages that each read the table the one before has written.

Every stage works on whole texts of any length and gives an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm.decontamination import without_benchmark_items
from covary.llm.mixing import mix_sources
from covary.llm.near_duplicates import without_near_duplicates
from covary.llm.sharding import assign_shards
from covary.llm.storage import stored
from covary.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; the model learns from the ``labels`` table.

    Rows without doc_id stay.  Null and empty texts have a low score.  Repeated rows of one doc_id all stay or all go.
    """
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = stored(score_toxicity(docs, model).where("score >= 0.5").select(F.col("doc_id").alias("_toxic")).distinct(), "toxic")
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows without doc_id and those with a null or blank text are in no group and stay.  Repeated rows of one doc_id all stay or all go.
    """
    return without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table.

    Null and empty texts contain none.  Repeated rows are judged alike.
    """
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources repeated to give their source its weight.

    A null source is a source of its own.  Null and empty texts count nothing and stay.  Repeated rows are repeated together.
    """
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to.

    Null and empty texts take no bytes.  Repeated rows each take theirs.
    """
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("source_mix", mix_by_source),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
