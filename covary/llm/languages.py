"""Languages of documents with mixed text.

Each word gets a score per language from the byte n-grams of its letters.  The script of the word leaves only
languages written in it.  The Viterbi algorithm then labels the words of a text so that their scores, less a
penalty for each switch of language, are greatest; runs of one label are the text's language spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.training_rows import bounded_sample, held_out, may_learn

#: Documents of each language that the n-gram model is counted on.
TRAINING_DOCUMENTS = 3000
#: Cost of a switch of language between two words, in nats.
SWITCH = 12.0
BUCKET_BITS = 16
#: A language uses a script if at least this share of its words does.
LEAST_SCRIPT_SHARE = 0.01

#: Script of a letter by the lead byte of its UTF-8 form: ranges and their numbers; the rest is 0 (Latin and others).
SCRIPT_RANGES = [
    (0xCE, 0xCF, 1),  # Greek
    (0xD0, 0xD4, 2),  # Cyrillic
    (0xD6, 0xD7, 3),  # Hebrew
    (0xD8, 0xDB, 4),  # Arabic
    (0xE0, 0xE0, 5),  # scripts of India and Thailand
    (0xE3, 0xE9, 6),  # Chinese and Japanese
    (0xEA, 0xED, 7),  # Korean
]
SCRIPTS = 8
_SCRIPT = np.zeros(256, np.uint8)
for _low, _high, _number in SCRIPT_RANGES:
    _SCRIPT[_low : _high + 1] = _number

_PREDICTED = "doc_id long, lang_pred string, score double, n_spans long, spans array<struct<first_word:long,last_word:long,lang:string>>"


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    low = T.LOWER[data]
    capital = np.flatnonzero((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)) + 1
    low[capital] += 0x20
    return low


def letter_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter byte of the words the buckets of the three and the five bytes around it, and each word's first letter."""
    inside = np.zeros(len(data) + 1, np.int16)
    inside[starts] += 1
    np.add.at(inside, ends, -1)
    kept = np.where(np.cumsum(inside[:-1]) > 0, fold_case(data) if len(data) > 1 else T.LOWER[data], 0).astype(np.uint32)
    wide = np.concatenate([[0, 0], kept, [0, 0]]).astype(np.uint32)
    three = (wide[1:-3] << 16) | (wide[2:-2] << 8) | wide[3:-1]
    at = np.flatnonzero(kept)
    first = np.concatenate([[0], np.cumsum(ends - starts)])[:-1]
    five = three[at] * np.uint32(0x9E3779B1) + wide[at] * np.uint32(0x85EBCA6B) + wide[at + 4] * np.uint32(0xC2B2AE35)
    shift = np.uint32(32 - BUCKET_BITS)
    short = (three[at] * np.uint32(0x9E3779B1)) >> shift
    return np.stack([short, (five >> shift) + np.uint32(1 << BUCKET_BITS)]), first


class LanguageModel:
    """Log-probabilities of n-gram buckets per language, and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        part = (counts + 0.5) / (counts.reshape(2, -1, len(languages)).sum(axis=1).repeat(1 << BUCKET_BITS, axis=0) + 1.0)
        logs = np.log(part)
        self.scores = (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32) / 2
        used = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
        used[~used.any(axis=1)] = True  # a script that no language uses rules none out
        self.barred = np.where(used, 0.0, -50.0).astype(np.float32)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row of scores for each word."""
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32)
        (short, long), first = letter_features(data, starts, ends)
        sums = np.add.reduceat(self.scores[short] + self.scores[long], first, axis=0)
        return sums + self.barred[np.maximum.reduceat(_SCRIPT[data], starts)]

    def label(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Best label of each word; the words of text ``k`` are ``first[k]`` to ``first[k + 1]``.

        All texts advance together, one word at a time, the longest first.
        """
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        start = first[:-1][order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
        came_from = np.empty(scores.shape, np.int16)
        labels = np.empty(len(scores), np.int16)
        best = np.zeros((len(order), len(self.languages)), np.float32)
        own = np.arange(len(self.languages), dtype=np.int16)
        for t, n in enumerate(active):
            at = start[:n] + t
            top = best[:n].argmax(axis=1)
            switched = best[np.arange(n), top] - SWITCH
            stay = best[:n] >= switched[:, None]
            came_from[at] = np.where(stay, own, top[:, None])
            best[:n] = np.where(stay, best[:n], switched[:, None]) + scores[at]
        now = best.argmax(axis=1).astype(np.int16)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = start[:n] + t
            labels[at] = now[:n]
            now[:n] = came_from[at, now[:n]]
        return labels

    def predict(self, batches):
        for batch in batches:
            scores, sizes, first, letters = [], [], [np.zeros(1, np.int64)], []
            for _, _, data, offsets in T.pieces(batch.column("text")):
                starts, ends = T.word_spans(data, offsets, T.LETTERS)
                scores.append(self.word_scores(data, starts, ends))
                sizes.append(ends - starts)
                first.append(np.searchsorted(starts, offsets[1:]) + first[-1][-1])
                plain = np.concatenate([[0], np.cumsum(T.LETTERS[data] & (data < 128))])
                some = np.diff(plain[offsets]) > 0
                for k in np.flatnonzero(~some & (np.diff(offsets) > 0)):  # perhaps letters beyond ASCII
                    some[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "ignore")))
                letters.append(some)
            yield self._rows(batch.column("doc_id"), *map(np.concatenate, (scores, sizes, first, letters)))

    def _rows(self, ids: pa.Array, scores: np.ndarray, sizes: np.ndarray, first: np.ndarray, letters: np.ndarray):
        labels = self.label(scores, first)
        n, kinds = len(ids), len(self.languages)
        text = np.repeat(np.arange(n), np.diff(first))
        weight = np.bincount(text * kinds + labels, sizes, n * kinds).reshape(n, kinds)
        share = weight.max(axis=1) / np.maximum(weight.sum(axis=1), 1)
        names = np.array([*self.languages, "und"], object)
        best = np.where(letters, weight.argmax(axis=1), kinds)
        begins = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])])[: len(labels)])
        ends = np.concatenate([begins[1:], [len(labels)]])[: len(begins)] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(begins - first[text[begins]]), pa.array(ends - first[text[begins]]), pa.array(names[labels[begins]], pa.string())],
            ["first_word", "last_word", "lang"],
        )
        bounds = np.searchsorted(begins, first).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(names[best], pa.string()), pa.array(np.where(letters, share, 0.0)),
             pa.array(np.diff(bounds).astype(np.int64)), pa.ListArray.from_arrays(bounds, spans)],
            ["doc_id", "lang_pred", "score", "n_spans", "spans"],
        )


def _count(batches):
    """Per language the counts of n-gram buckets and, behind them, of scripts."""
    size = (2 << BUCKET_BITS) + SCRIPTS
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, _, data, offsets in T.pieces(batch.column("text")):
            for k in range(len(offsets) - 1):
                own = data[offsets[k] : offsets[k + 1]]
                starts, ends = T.word_spans(own, np.array([0, len(own)]), T.LETTERS)
                if len(starts):
                    total = totals.setdefault(langs[first + k], np.zeros(size, np.int64))
                    total[: 2 << BUCKET_BITS] += np.bincount(letter_features(own, starts, ends)[0].ravel(), minlength=2 << BUCKET_BITS)
                    total[2 << BUCKET_BITS :] += np.bincount(np.maximum.reduceat(_SCRIPT[own], starts), minlength=SCRIPTS)
    for lang, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"]
        )


def learn_languages(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Model of the values of ``lang``, from whole texts of about ``most`` documents of each; None without any."""
    known = documents.where(may_learn(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample, _ = bounded_sample(known.select("doc_id", "lang", "text"), "lang", most)
    counted = (
        sample.select("lang", "text").mapInArrow(_count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    if counted.empty:
        return None
    languages = sorted(counted["lang"].unique())
    table = np.zeros(((2 << BUCKET_BITS) + SCRIPTS, len(languages)))
    table[counted["bucket"], np.searchsorted(languages, counted["lang"].to_numpy(str))] = counted["n"]
    return LanguageModel(languages, table[:-SCRIPTS], table[-SCRIPTS:])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, lang_pred, score, n_spans, spans.

    ``lang_pred`` is the language with the most letters, ``score`` its share of them, and ``spans`` lists runs of words
    (counted from 0) in one language.  A null text, one without letters, and every text when there is no model is
    ``und`` with score 0.  Texts of any length are labelled whole.  Repeated rows get equal results; an empty table gives none.
    """
    T.limit_batches(documents.sparkSession)
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return narrow.selectExpr("doc_id", "'und' AS lang_pred", "0D AS score", "0L AS n_spans", "CAST(array() AS array<struct<first_word:bigint,last_word:bigint,lang:string>>) AS spans")
    return narrow.mapInArrow(model.predict, _PREDICTED)


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the ``documents`` table; one in five is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(documents, learn_languages(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "n_spans")
