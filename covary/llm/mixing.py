"""Sources mixed by temperature: small sources are repeated, none is cut.

The token share of each source is raised to an exponent between 0 (all sources alike) and 1 (as they
are).  The exponent is narrowed down until the most repeated source meets the repetition limit, or the
mix a target entropy.  The weights become budgets: the source that needs it least is read once, every
other so often that its tokens reach its weight.  Each reading of a source is a new permutation, and the
last one ends, block by block, where the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covary.llm.storage import free_names, stored

#: No source is read more often than this.
MOST_READINGS = 2.0
#: Exponents tried in one pass, and passes: the bracket shrinks by this factor each time.
TRIES, PASSES = 32, 4
#: Blocks of a permutation, and blocks of the block in which the budget ends.
BLOCK_BITS = 10


def n_words(text: Column) -> Column:
    """Words between white space; a null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fit_exponent(shares: DataFrame, most_readings: float | None, entropy: float | None) -> float:
    """Least exponent that keeps the repetition limit, or the greatest that reaches ``entropy`` (in nats).

    ``shares`` has one row per source with its ``share``.  More repetition and more entropy both come with a
    smaller exponent.  Without sources the exponent is 1.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / TRIES
        tried = shares.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(TRIES))))
        raised = tried.withColumn("w", F.pow("share", F.lit(low) + F.col("k") * F.lit(step)))
        found = raised.groupBy("k").agg(
            (F.max(F.col("w") / F.col("share")) / F.min(F.col("w") / F.col("share"))).alias("readings"),
            (F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")).alias("entropy"),
        ).collect()
        if not found:
            return 1.0
        if entropy is None:
            good = [r.k for r in found if r.readings <= most_readings * (1 + 1e-12)]
            k = min(good, default=TRIES)
            low, high = low + max(k - 1, 0) * step, low + k * step
        else:
            good = [r.k for r in found if r.entropy >= entropy]
            k = max(good, default=0)
            low, high = low + k * step, low + min(k + 1, TRIES) * step
    return high if entropy is None else low


def _block(key: Column, level: int) -> Column:
    return F.shiftrightunsigned(key, 64 - BLOCK_BITS * level).bitwiseAND((1 << BLOCK_BITS) - 1)


def _spent(units: DataFrame, budgets: DataFrame, level: int) -> DataFrame:
    """For each source the block in which its remaining budget ends, and what is left of it there."""
    sums = (
        units.join(budgets, F.col("of").eqNullSafe(F.col("source")))
        .where(F.lit(True) if level == 1 else _block(F.col("key"), 1) == F.col("block1"))
        .groupBy("source", _block(F.col("key"), level).alias("block")).agg(F.sum("tokens").alias("tokens"), F.first("left").alias("left"))
    )
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("block")) - F.col("tokens")
    return (
        sums.withColumn("before", before).where("before < left").groupBy("source")
        .agg(F.max("block").alias(f"block{level}"), F.max_by(F.col("left") - F.col("before"), "block").alias("left"))
    )


def mix_plan(documents: DataFrame, most_readings: float | None = MOST_READINGS, entropy: float | None = None) -> DataFrame:
    """One row per source: source, tokens, weight, readings, and where the last reading ends.

    A null source is a source of its own; sources without a word are read once.
    """
    units = stored(
        documents.select(F.col("source").alias("of"), last_order().alias("key"), n_words(F.col("text")).alias("tokens")), "tokens"
    )
    sizes = stored(units.groupBy(F.col("of").alias("source")).agg(F.sum("tokens").alias("tokens")), "sources")
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    shares = sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(total))
    exponent = fit_exponent(shares, most_readings, entropy)
    raised = shares.withColumn("w", F.pow("share", F.lit(exponent)))
    sums = raised.agg(F.sum("w").alias("w"), F.min(F.col("w") / F.col("share")).alias("least")).first()
    readings = F.coalesce(F.pow("share", F.lit(exponent - 1)) / F.lit(sums.least or 1.0), F.lit(1.0))
    plan = sizes.withColumn("share", F.when(F.col("tokens") > 0, F.col("tokens") / F.lit(total))).select(
        "source", "tokens", (F.pow("share", F.lit(exponent)) / F.lit(sums.w or 1.0)).alias("weight"),
        F.greatest(F.round(readings, 9), F.lit(1.0)).alias("readings"),
    )
    plan = stored(plan.withColumn("left", (F.col("readings") - F.floor("readings")) * F.col("tokens")), "plan")
    one = stored(_spent(units, plan.where("left > 0").select("source", "left"), 1), "budgets")
    two = _spent(units, one, 2).select(F.col("source").alias("of"), "block2")
    ends = one.select(F.col("source").alias("at"), "block1").join(two, F.col("at").eqNullSafe(F.col("of")), "left")
    end = F.col("block1") * (1 << BLOCK_BITS) + F.coalesce("block2", F.lit(0))
    return plan.join(ends, F.col("source").eqNullSafe(F.col("at")), "left").select(
        "source", "tokens", "weight", "readings", F.coalesce(end, F.lit(-1)).cast("long").alias("end")
    )


def last_order() -> Column:
    """Place of a document in the permutation of its source's last, partial reading."""
    return F.xxhash64(F.lit("last"), F.col("doc_id"), F.col("text").cast("string"))


def mix_sources(documents: DataFrame, most_readings: float | None = MOST_READINGS, entropy: float | None = None) -> DataFrame:
    """``documents``, each as often as its source is read, with two more columns: reading and position.

    ``reading`` counts from 0.  ``position`` (0 to 1) is a training order: sorted by it, every stretch of the
    mix holds the sources in their weights.  Input columns with these names are replaced, all others stay.

    Every document occurs at least once.  Budgets are met to a millionth of the source or one document.  Repeated rows
    of one document are taken or left together.  Texts of any length stay whole.  Null or empty texts have no tokens; an empty table stays empty.
    """
    source_, readings_, end_ = free_names(documents, "_source", "_readings", "_end")
    plan = stored(mix_plan(documents, most_readings, entropy), "plan").select(
        F.col("source").alias(source_), F.col("readings").alias(readings_), F.col("end").alias(end_)
    )
    own = [F.col(c) for c in documents.columns if c.lower() not in ("reading", "position")]
    whole = F.floor(readings_).cast("int")
    taken = F.shiftrightunsigned(last_order(), 64 - 2 * BLOCK_BITS) <= F.col(end_)
    reading = F.explode(F.sequence(F.lit(0), whole - F.when(taken, 0).otherwise(1)))
    place = F.when(F.col("reading") == F.floor(readings_), last_order()).otherwise(F.xxhash64("reading", "doc_id", "text"))
    return (
        documents.select(*own).join(plan, F.col("source").eqNullSafe(F.col(source_)))
        .select(*own, readings_, reading.alias("reading"))
        .withColumn("position", (F.col("reading") + F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))) / F.col(readings_))
        .withColumn("position", F.least("position", F.lit(1.0))).drop(readings_)
    )


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of the ``documents`` table: one row per reading of a document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "source", "reading", "position", n_words(F.col("text")).alias("tokens"))
