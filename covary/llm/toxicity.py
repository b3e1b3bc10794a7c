"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so words are labelled first: in a toxic document a word counts as toxic if it, or
one of its beginnings, occurs far more often in toxic documents than in others.  The random field learns from these
labelled words; beginnings let it judge inflected and compound words that it never saw.  Forward-backward marginals give each word its
probability, their sum, maximum and density give the score of the document, and runs of likely words the offending spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.languages import fold_case
from covary.llm.training_rows import bounded_sample, held_out, may_learn

#: Documents of each label to learn from.
TRAINING_DOCUMENTS = 2500
#: Bytes of text of each label to learn from; the document that reaches them is still taken whole.
TRAINING_BYTES = 16 << 20
#: Beginnings of a word, in bytes, that are features beside the whole word.
PREFIXES = (4, 5, 6, 7, 8)
BUCKET_BITS = 18
#: A feature marks toxic words if it is in this share of toxic documents, and so many times more often than in others.
LEAST_SHARE, LEAST_RATIO = 0.02, 6.0
#: and if chance explains that with less than exp(-8).
LEAST_SURPRISE = 8.0
#: Words on each side of a labelled word that the random field is trained on.
CONTEXT = 8
STEPS, RATE, DECAY = 150, 0.2, 1e-5

_SCORED = "doc_id long, score double, toxic_words double, spans array<struct<first_word:long,last_word:long>>"


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Buckets of each word (a row for each kind of feature); a beginning as long as the word falls into bucket 0."""
    low = fold_case(data) if len(data) > 1 else data
    shift = np.uint64(64 - BUCKET_BITS)
    rows = [T.word_hashes(low, starts, ends) >> shift]
    for k in PREFIXES:
        cut = np.minimum(starts + k, ends)
        row = T.mix(T.word_hashes(low, starts, cut) + np.uint64(k)) >> shift
        rows.append(np.where(starts + k < ends, row, np.uint64(0)))
    return np.stack(rows).astype(np.int64)


def marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each word is toxic, by the forward-backward algorithm, and the forward and backward odds.

    ``odds`` are a word's own odds and ``moves[i, j]`` the weight of label j after label i.  The words of text ``k`` are ``first[k]``
    to ``first[k + 1]``.  All texts advance together, one word at a time, the longest first.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start = first[:-1][order]
    active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
    forward, backward = np.empty(len(odds)), np.empty(len(odds))
    now = np.zeros(len(order))
    for t, n in enumerate(active):
        at = start[:n] + t
        now[:n] = odds[at] * (moves[0, 1] + now[:n] * moves[1, 1]) / (moves[0, 0] + now[:n] * moves[1, 0])
        forward[at] = now[:n]
    after = np.ones(len(order))
    for t in range(len(active) - 1, -1, -1):
        at = start[: active[t]] + t
        backward[at] = after[: active[t]]
        x = odds[at] * after[: active[t]]
        after[: active[t]] = (moves[1, 0] + moves[1, 1] * x) / (moves[0, 0] + moves[0, 1] * x)
    both = forward * backward
    return both / (1 + both), forward, backward


def document_features(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum, maximum and density of the marginals of each text, scaled for the logistic model."""
    n = np.diff(first)
    total = np.concatenate([[0.0], np.cumsum(p)])
    total = total[first[1:]] - total[first[:-1]]
    most = np.zeros(len(n))
    if len(p):
        most[n > 0] = np.maximum.reduceat(p, first[:-1][n > 0])
    density = total / np.maximum(n, 1)
    return np.stack([np.ones(len(n)), np.log1p(np.maximum(total, 0)), most, np.sqrt(np.maximum(density, 0)), np.log1p(n) / 5], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a little shrinkage, by Newton's method."""
    w = np.zeros(x.shape[1])
    shrink = np.diag([1e-6, *[1e-2] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + shrink + 1e-9 * np.eye(len(w)), x.T @ (weight * (y - p)) - shrink @ w)
        w += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return w


@dataclass
class ToxicityModel:
    """Feature weights and label moves of the random field, and the document model on its marginals."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def word_odds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(self.weights[word_features(data, starts, ends)].sum(axis=0), -30, 30))

    def score(self, batches):
        for batch in batches:
            odds, first = [np.empty(0)], [np.zeros(1, np.int64)]
            for _, _, data, offsets in T.pieces(batch.column("text")):
                starts, ends = T.word_spans(data, offsets, T.LETTERS)
                odds.append(self.word_odds(data, starts, ends))
                first.append(np.searchsorted(starts, offsets[1:]) + first[-1][-1])
            bounds = np.concatenate(first)
            p, _, _ = marginals(np.concatenate(odds), bounds, self.moves)
            x = document_features(p, bounds)
            total = np.concatenate([[0.0], np.cumsum(p)])
            text = np.repeat(np.arange(len(batch)), np.diff(bounds))
            likely = np.flatnonzero(p >= 0.5)
            new = np.concatenate([[True], (np.diff(likely) > 1) | (np.diff(text[likely]) > 0)])[: len(likely)]
            begins, ends = likely[new], likely[np.concatenate([new[1:], [True]])[: len(likely)]]
            spans = pa.StructArray.from_arrays(
                [pa.array(begins - bounds[text[begins]]), pa.array(ends - bounds[text[begins]])], ["first_word", "last_word"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(x @ self.document, -30, 30)))),
                 pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                 pa.ListArray.from_arrays(np.searchsorted(begins, bounds).astype(np.int32), spans)],
                ["doc_id", "score", "toxic_words", "spans"],
            )


def label_words(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a feature that is typical of toxic texts."""
    marked = np.zeros(features.shape[1], bool)
    groups = toxic.sum(), (~toxic).sum()
    for row in features:
        pairs = np.unique(row.astype(np.int64) * len(toxic) + text)
        bucket, of = pairs // len(toxic), pairs % len(toxic)
        bad = np.bincount(bucket[toxic[of]], minlength=1 << BUCKET_BITS)
        good = np.bincount(bucket[~toxic[of]], minlength=1 << BUCKET_BITS)
        part = np.clip(bad / np.maximum(bad + good, 1), 1e-9, 1 - 1e-9)
        usual = groups[0] / len(toxic)
        surprise = (bad + good) * (part * np.log(part / usual) + (1 - part) * np.log((1 - part) / (1 - usual)))
        bad_share, good_share = bad / groups[0], (good + 0.5) / groups[1]
        typical = (bad_share >= LEAST_SHARE) & (bad_share >= LEAST_RATIO * good_share) & (surprise >= LEAST_SURPRISE)
        typical[0] = False
        marked |= typical[row]
    return marked & toxic[text]


def fit_field(features: np.ndarray, labels: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and label moves that make ``labels`` likeliest, by gradient ascent (Adam).

    ``first`` bounds the training sequences.
    """
    buckets, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    inner = np.ones(len(labels), bool)
    inner[first[:-1]] = False  # words with a predecessor
    later = np.flatnonzero(inner)
    w = np.zeros(len(buckets) + 4)
    w[-4:] = [0, -3, 0, 0]
    speed, size = np.zeros_like(w), np.zeros_like(w)
    seen = np.bincount(2 * labels[later - 1] + labels[later], minlength=4)
    for step in range(1, STEPS + 1):
        moves = np.exp(w[-4:]).reshape(2, 2)
        odds = np.exp(np.clip(w[place].sum(axis=0), -30, 30))
        p, forward, backward = marginals(odds, first, moves)
        a, b = forward[later - 1], odds[later] * backward[later]
        pairs = np.stack([np.full(len(a), moves[0, 0]), b * moves[0, 1], a * moves[1, 0], a * b * moves[1, 1]])
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1)
        gradient = np.zeros_like(w)
        for row in place:
            gradient[:-4] += np.bincount(row, labels - p, len(buckets))
        gradient[-4:] = seen - expected
        gradient = gradient / len(labels) - DECAY * w
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient**2
        w += RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS)
    weights[buckets] = w[:-4]
    return weights, np.exp(w[-4:]).reshape(2, 2)


def _fit(batches, share: dict[int, float]):
    """One row with the model of a sample (text, toxic, and the number of texts its label had before it was bounded) that a single task can hold; none if a label is missing."""
    sample = list(batches)
    toxic = np.array([x for batch in sample for x in batch.column("toxic").to_pylist()], bool)
    if toxic.all() or not toxic.any():
        return
    drawn = np.concatenate([batch.column("drawn").to_numpy() for batch in sample])
    share = {label: part * (toxic == label).sum() / drawn[toxic == label][0] for label, part in share.items()}
    features, first = [], [np.zeros(1, np.int64)]
    for batch in sample:
        for _, _, data, offsets in T.pieces(batch.column("text")):
            starts, ends = T.word_spans(data, offsets, T.LETTERS)
            features.append(word_features(data, starts, ends).astype(np.int32))
            first.append(np.searchsorted(starts, offsets[1:]) + first[-1][-1])
    features, first = np.concatenate(features, axis=1), np.concatenate(first)
    text = np.repeat(np.arange(len(toxic)), np.diff(first))
    marked = label_words(features, text, toxic)

    near = np.convolve(marked, np.ones(2 * CONTEXT + 1), "same") > 0.5
    spread = np.arange(len(marked)) // (2 * CONTEXT) % 12 == 0  # ordinary stretches of all texts
    used = np.flatnonzero((near | spread)[: len(marked)])
    if not len(used):
        return
    cut = np.flatnonzero(np.concatenate([[True], (np.diff(used) > 1) | (np.diff(text[used]) > 0)]))
    weights, moves = fit_field(features[:, used], marked[used].astype(np.int64), np.concatenate([cut, [len(used)]]))

    odds = np.exp(np.clip(sum(weights[row] for row in features), -30, 30))
    x = document_features(marginals(odds, first, moves)[0], first)
    document = fit_logistic(x, toxic, np.where(toxic, 1 / share[1], 1 / share[0]))
    yield pa.RecordBatch.from_arrays(
        [pa.array([weights.astype(np.float32).tobytes()]), pa.array([moves.ravel().tolist()]), pa.array([document.tolist()])],
        ["weights", "moves", "document"],
    )


def training_texts(documents: DataFrame, labels: DataFrame, most: int, most_bytes: int) -> tuple[DataFrame, dict]:
    """Whole texts (text, toxic, drawn) of about ``most`` documents with each label, and each label's sampled share.

    Where texts are long there are fewer: a label takes no further one once it has ``most_bytes`` of text.  ``drawn`` is the
    number of texts that its label had before.
    """
    rows = labels.where(may_learn(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen, share = bounded_sample(rows, "toxic", most)
    texts = documents.where(may_learn(F.col("doc_id")) & F.col("text").isNotNull()).select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()
    of_label = Window.partitionBy("toxic")
    before = F.sum(F.octet_length("text")).over(of_label.orderBy(F.xxhash64("text"), "text").rowsBetween(Window.unboundedPreceding, -1))
    sized = sample.withColumns({"before": F.coalesce(before, F.lit(0)), "drawn": F.count("*").over(of_label)})
    return sized.where(F.col("before") < most_bytes).drop("before"), share


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES
) -> ToxicityModel | None:
    """Model of ``labels.toxic``, from the ``training_texts``; None if one label is missing.

    A document that is labelled more than once counts as toxic if any label says so.
    """
    sample, share = training_texts(documents, labels, most, most_bytes)
    fitted = sample.repartition(1).sortWithinPartitions("text").mapInArrow(
        lambda batches: _fit(batches, share), "weights binary, moves array<double>, document array<double>"
    ).collect()
    if not fitted:
        return None
    row = fitted[0]
    return ToxicityModel(np.frombuffer(row.weights, np.float32), np.array(row.moves).reshape(2, 2), np.array(row.document))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, score, toxic_words, spans.

    ``score`` is the probability that the document is toxic, ``toxic_words`` the expected number of toxic words and ``spans``
    the runs of words (of letters, from 0) that are likely toxic.  Null and empty texts have no words and a low score;
    without a model every score is 0.  Texts of any length are scored whole.  Repeated rows get equal results; an empty table gives none.
    """
    T.limit_batches(documents.sparkSession)
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return narrow.selectExpr("doc_id", "0D AS score", "0D AS toxic_words", "CAST(array() AS array<struct<first_word:bigint,last_word:bigint>>) AS spans")
    return narrow.mapInArrow(model.score, _SCORED)


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table; one in five is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_words", F.size("spans").alias("n_spans"),
    )
