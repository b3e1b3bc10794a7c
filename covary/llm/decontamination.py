"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so comparing their MinHash samples would miss it.
The items are therefore partitioned by the size of their shingle sets: 1, 2, 3-4, 5-8, ... up to
``u`` shingles.  For each size class a document's shingles are cut into blocks of ``u`` and each block
is sampled like an item.  A passage of an item lies in one or two blocks; its least shingle is then
also the least of its block in about one sample of four, so that 64 samples miss an item that is 3/4
contained in fewer than one of a million cases.  Items that share a sample with a block are verified
by the exact share of their distinct shingles that the whole document contains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.storage import stored

WIDTH = 5
PERCENT = 75
SAMPLES = 64
#: Items are searched in parts of about this many bytes, one pass over the documents for each.
PART_BYTES = 1 << 23

_factors = np.random.default_rng(11).integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FOUND = "doc_id long, item_id long, n_item_shingles long, n_found long"


class ItemIndex:
    """Shingle sets of some items and, for each size class, the items with each MinHash sample."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = item_ids
        self.sets: list[np.ndarray] = []
        for _, _, data, offsets in T.pieces(pa.array(texts, pa.string())):
            hashes, bounds = T.shingles(data, offsets, T.ALNUM, WIDTH)
            self.sets += [T.distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        by_size: dict[int, list[int]] = {}
        for item, own in enumerate(self.sets):
            if len(own):
                by_size.setdefault(1 << (len(own) - 1).bit_length(), []).append(item)
        #: For each class: its block size, and for each sample the sorted values, their items and a table of low bits.
        self.classes = []
        for size, items in sorted(by_size.items()):
            least = np.array([
                np.multiply.outer(_factors, (self.sets[i] >> np.uint64(32)).astype(np.uint32)).min(axis=1) for i in items
            ])
            # the fewer bits a table has for each item, the more blocks are looked up in vain; the tables stay small all the same
            bits = min(max(12, (64 * len(items)).bit_length()), max(17, (8 * len(items)).bit_length()))
            samples = []
            for k in range(SAMPLES):
                order = np.argsort(least[:, k], kind="stable")
                low = np.zeros(1 << bits, bool)
                low[least[:, k] & np.uint32((1 << bits) - 1)] = True
                samples.append((least[order, k], np.array(items)[order], low))
            self.classes.append((size, np.uint32((1 << bits) - 1), samples))

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) rows, for texts whose shingles lie between ``bounds``, that share a sample."""
        found = [np.empty((0, 2), np.int64)]
        counts = np.diff(bounds)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        cuts = []
        for size, _, _ in self.classes:
            blocks = -(-counts // size)
            first = np.concatenate([[0], np.cumsum(blocks)])
            text = np.repeat(np.arange(len(counts)), blocks)
            cuts.append((text, bounds[text] + (np.arange(first[-1]) - first[text]) * size))
        for k in range(SAMPLES if len(hashes) else 0):
            values = short * _factors[k]
            for (text, starts), (_, mask, samples) in zip(cuts, self.classes, strict=True):
                known, items, low = samples[k]
                least = np.minimum.reduceat(values, starts)
                maybe = np.flatnonzero(low[least & mask])
                a = np.searchsorted(known, least[maybe], "left")
                b = np.searchsorted(known, least[maybe], "right")
                maybe, a, b = maybe[b > a], a[b > a], b[b > a]
                if len(maybe):
                    place = np.repeat(a - np.concatenate([[0], np.cumsum(b - a)[:-1]]), b - a) + np.arange((b - a).sum())
                    found.append(np.stack([text[np.repeat(maybe, b - a)], items[place]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def search(self, batches):
        for batch in batches:
            for first, last, data, offsets in T.pieces(batch.column("text")):
                hashes, bounds = T.shingles(data, offsets, T.ALNUM, WIDTH)
                ids = batch.column("doc_id").slice(first, last - first)
                rows = []
                for text, item in self.candidates(hashes, bounds):
                    own = self.sets[item]
                    n = int(np.isin(own, hashes[bounds[text] : bounds[text + 1]]).sum())
                    if 100 * n >= PERCENT * len(own):
                        rows.append((ids[int(text)].as_py(), self.item_ids[item], len(own), n))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                        ["doc_id", "item_id", "n_item_shingles", "n_found"],
                    )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains: doc_id, item_id, n_item_shingles, n_found, containment.

    Words are runs of letters and digits, A-Z lower-cased, so changed punctuation hides no passage.
    An item is contained when 3/4 or more of its distinct five-word shingles occur in the document.  An
    item of fewer than five words matches only a document that consists of the same words.

    Null or empty texts match nothing; a repeated document or item gives the same rows again once; an
    empty table gives no rows.  The items are read in parts of bounded size, so a large benchmark takes
    more passes over the documents and no more memory than one part.  Texts of any length are searched whole.
    """
    spark = documents.sparkSession
    T.limit_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = -(-size // PART_BYTES)
    found = spark.createDataFrame([], _FOUND)  # each part's result is written before the next part is read
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])
        found = found.unionByName(stored(texts.mapInArrow(index.search, _FOUND), "matches"))
    return found.distinct().withColumn("containment", F.col("n_found") / F.col("n_item_shingles"))


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item; rows without doc_id stay."""
    hit = stored(benchmark_matches(documents, benchmark).select(F.col("doc_id").alias("_hit")).distinct(), "hits")
    return documents.join(hit, documents["doc_id"] == hit["_hit"], "left_anti")


def run_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return benchmark_matches(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
