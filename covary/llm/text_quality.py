"""Quality scores from trusted good documents and unlabelled web text.

Bad documents are rarely labelled, and those that are don't stand for all others.  So the model learns from good documents and
from a mixture of unknown ones: positive-unlabelled learning.

1. A text is described by how often it uses runs of three kinds of characters, by its words, and by its length and repetition.
2. The share of good documents among the unlabelled ones, the class prior, is estimated: a first model tells trusted from
   unlabelled text, and among the documents of another half that look most trusted, the unlabelled ones are as good as all good.
   Their share there is therefore the class prior or more; the least such share that chance doesn't explain is taken.
3. The final model minimises the non-negative unbiased risk: the loss of the bad documents is that of the unlabelled ones less the
   good ones' part of it, and never counts below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covary.llm import flat_text as T

#: Trusted and unlabelled documents to learn from, and bytes of text of each.
TRUSTED_DOCUMENTS, UNLABELLED_DOCUMENTS = 4000, 8000
TRAINING_BYTES = 32 << 20
STEPS, RATE, DECAY = 400, 0.2, 1e-4
#: Chance of an estimate of the class prior that is too low.
RISK = 0.1
#: Every FOLDS-th document, by the checksum of its doc_id as text, is held out.
FOLDS, HELD_OUT = 4, 2

#: Kinds of characters: small letters, capitals, digits, blanks, line ends, sentence marks, quotes and brackets, symbols, beyond ASCII, controls.
KINDS = np.full(256, 9, np.int64)
for _kind, _characters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:!?", b"\"'()-", b"#$%&*+/<=>@[\\]^_`{|}~"]):
    KINDS[list(_characters)] = _kind
KINDS[128:] = 8
RUNS, WORDS = 1000, 1 << 9
#: Words vary more than runs of characters; at full weight a small sample would be learned by heart.
WORD_WEIGHT = 0.1
FEATURES = RUNS + WORDS + 5

_SCORED = "doc_id long, score double"


def _shares(text: np.ndarray, code: np.ndarray, texts: int, codes: int) -> np.ndarray:
    """Square root of the share of each code in each text: every row has length one."""
    counts = np.bincount(text * codes + code, minlength=texts * codes).reshape(texts, codes).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of whole texts, a row for each; a text without characters has zeros only."""
    texts, n = len(offsets) - 1, np.diff(offsets)
    kinds = KINDS[data]
    runs = kinds[:-2] * 100 + kinds[1:-1] * 10 + kinds[2:]
    of = np.repeat(np.arange(texts), n)
    whole = of[:-2] == of[2:]
    starts, ends = T.word_spans(data, offsets, T.SPACED)
    hashes = T.word_hashes(data, starts, ends) if len(starts) else np.empty(0, np.uint64)
    word_of = of[starts]
    words = np.bincount(word_of, minlength=texts)
    own = np.bincount(T.distinct(T.mix(hashes) >> np.uint64(24) | word_of.astype(np.uint64) << np.uint64(40)).astype(np.int64) >> 40, minlength=texts)
    again = np.zeros(texts)  # words that repeat the one before
    if len(starts) > 1:
        again = np.bincount(word_of[1:][(hashes[1:] == hashes[:-1]) & (word_of[1:] == word_of[:-1])], minlength=texts)
    some = np.maximum(words, 1)
    numbers = [np.log1p(n) / 10, np.log1p(words) / 10, np.log(some / np.maximum(own, 1)) / 3, again / some, np.log1p(n / some) / 3]
    return np.concatenate(
        [_shares(of[2:][whole], runs[whole], texts, RUNS),
         np.float32(WORD_WEIGHT) * _shares(word_of, (hashes % np.uint64(WORDS)).astype(np.int64), texts, WORDS),
         np.stack(numbers, axis=1).astype(np.float32)], axis=1,
    )


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def minimise(x: np.ndarray, slope) -> np.ndarray:
    """Weights (the last is the constant) that ``slope``, the loss's derivative by each row's value, leads to (Adam)."""
    w = np.zeros(x.shape[1] + 1, np.float32)
    speed, size = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        by_row = slope(x @ w[:-1] + w[-1]).astype(np.float32)
        gradient = np.append(by_row @ x, by_row.sum()) + DECAY * np.append(w[:-1], 0)
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient**2
        w -= RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return w


def fit_risk(x: np.ndarray, trusted: np.ndarray, prior: float) -> np.ndarray:
    """Weights of least non-negative unbiased risk under the logistic loss.

    Where the bad documents' loss comes out below zero, the model explains the good ones' part too well: the step goes back.
    """
    good, unknown = trusted / trusted.sum(), ~trusted / (~trusted).sum()

    def slope(z):
        p = sigmoid(z)
        as_bad = np.logaddexp(0, z)
        bad_risk = unknown @ as_bad - prior * (good @ as_bad)
        by_bad = (unknown - prior * good) * p
        return prior * good * (p - 1) + by_bad if bad_risk >= 0 else -by_bad

    return minimise(x, slope)


def estimate_prior(x: np.ndarray, trusted: np.ndarray) -> float:
    """Share of good documents among those not ``trusted``; rows come in any order that has nothing to do with quality."""
    half = np.arange(len(x)) % 2 == 0
    good, unknown = trusted[half] / trusted[half].sum(), ~trusted[half] / (~trusted[half]).sum()
    w = minimise(x[half], lambda z: unknown * sigmoid(z) - good * sigmoid(-z))
    z = x[~half] @ w[:-1] + w[-1]
    at = np.sort(z[trusted[~half]])
    good_above = 1 - np.arange(len(at)) / len(at)
    others = np.sort(z[~trusted[~half]])
    others_above = 1 - np.searchsorted(others, at) / len(others)
    doubt = sum(np.sqrt(np.log(4 / RISK) / (2 * len(part))) for part in (at, others))
    best = np.argmin((others_above + doubt) / good_above)
    return float(np.clip(others_above[best] / good_above[best], 0.01, 0.99))


@dataclass
class QualityModel:
    """Feature weights, the constant last, and the class prior that they were learned with."""

    weights: np.ndarray
    prior: float

    def score(self, batches):
        for batch in batches:
            for first, last, data, offsets in T.pieces(batch.column("text")):
                z = describe(data, offsets) @ self.weights[:-1] + self.weights[-1]
                z[np.diff(offsets) == 0] = -30
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(sigmoid(z.astype(float)))], ["doc_id", "score"]
                )


def _fit(batches):
    """One row with the model of a sample (text, trusted) that a single task can hold; none if one of the two kinds has fewer than two documents in each half."""
    rows, kinds = [np.empty((0, FEATURES), np.float32)], [np.empty(0, bool)]
    for batch in batches:
        kinds.append(batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool))
        rows += [describe(data, offsets) for _, _, data, offsets in T.pieces(batch.column("text"))]
    x, trusted = np.concatenate(rows), np.concatenate(kinds)
    if min(trusted[::2].sum(), trusted[1::2].sum(), (~trusted[::2]).sum(), (~trusted[1::2]).sum()) < 2:
        return
    prior = estimate_prior(x, trusted)
    weights = fit_risk(x, trusted, prior)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([prior])], ["weights", "prior"])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing, by the checksum of its doc_id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def _sample(texts: DataFrame, most: int) -> DataFrame:
    """About ``most`` whole texts chosen by a hash, fewer where they are long."""
    share = min(1.0, most / max(texts.count(), 1))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.lit(float(1 << 53))
    before = F.sum(F.octet_length("text")).over(Window.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    chosen = texts.withColumn("place", place).where(F.col("place") < share)
    return chosen.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < TRAINING_BYTES).drop("before")


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Model of ``labels.quality`` = 1, or None if there are too few documents to learn from.

    Only labels of 1 are read: they name the trusted documents.  The unlabelled text is a sample of all documents, whatever their
    labels.  Held-out documents are in neither.  The sample is bounded by ``TRUSTED_DOCUMENTS``, ``UNLABELLED_DOCUMENTS`` and, for
    each kind, ``TRAINING_BYTES``; the text that reaches the bytes is still taken whole.
    """
    usable = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")) & (F.length("text") > 0)).select("doc_id", F.col("text").cast("string").alias("text"))
    good = labels.where("quality = 1").select("doc_id").distinct()
    trusted = _sample(usable.join(good, "doc_id", "left_semi"), TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True))
    unlabelled = _sample(usable, UNLABELLED_DOCUMENTS).withColumn("trusted", F.lit(False))
    sample = trusted.unionByName(unlabelled).repartition(1).sortWithinPartitions(F.xxhash64("text", "trusted"), "doc_id")
    fitted = sample.select("text", "trusted").mapInArrow(_fit, "weights binary, prior double").collect()
    return QualityModel(np.frombuffer(fitted[0].weights, np.float32), fitted[0].prior) if fitted else None


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id and score, the probability that the document is good.

    Whole texts are scored, however long.  A null or empty text has a score near 0; without a model every score is 0.5.  Repeated
    rows get equal scores; an empty table gives none.  Other columns are not read.
    """
    T.limit_batches(documents.sparkSession)
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.selectExpr("doc_id", "0.5D AS score") if model is None else narrow.mapInArrow(model.score, _SCORED)


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table; one in four is held out from learning.  0.7 or more counts as good."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
