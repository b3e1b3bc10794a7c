"""Near-duplicate documents by odd sketches of MinHash samples.

1. Every text becomes its set of distinct word shingles.  192 MinHash samples of the set give an odd
   sketch (512 parity bits, each sample flipping one) and, in part, 24 band keys of 4 samples each.
2. Texts with equal sets are one text from here on.
3. Texts that share a band key are candidates.  Each is first compared only with the least and the
   greatest document of all its buckets and with its partner in buckets of two; the population count
   of the XOR of two odd sketches estimates their similarity and drops the clearly different ones,
   then the full sets decide.
4. Buckets that still hold several groups compare the members of different groups with each other, in
   blocks that hold as many shingles as a task can: first their sketches, then the full sets of those that may be
   alike.  Groups that turn out to be linked are one from then on, so a block gives at most one link for each
   member, and a large group of copies never turns into all of its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import bloom
from covary.llm import flat_text as T
from covary.llm.storage import groups_of, stored

WIDTH = 5
PERCENT = 75
#: A pair at the limit shares one of the bands in all but one of 9,000 cases, a closer one more surely.
BANDS, ROWS = 24, 4
SAMPLES = 192
BITS = 512
#: Sketches that estimate less than this are not compared further: over four standard errors below the limit.
LEAST_ESTIMATE = PERCENT / 100 - 0.19
#: Shingles of a bucket's members that make a block; the text that reaches them is still taken whole.
BLOCK_SHINGLES = 1 << 19

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _rng.integers(0, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCHED = "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"


def min_samples(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the multiplicative permutations ``factors``."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(factors, short[k : k + 1024]).min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples (a row for each text) as rows of 64-bit integers."""
    n = len(samples)
    places = T.mix(samples.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64))
    places = (places % np.uint64(BITS)).astype(np.int64) + np.arange(n)[:, None] * BITS
    parity = (np.bincount(places.ravel(), minlength=n * BITS) & 1).astype(np.uint8)
    return np.packbits(parity.reshape(n, BITS), axis=1).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Differing bits expected between the odd sketches of two sets with this similarity."""
    return math.ceil(BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / BITS)))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel())
    )


def _sketch(batches):
    for batch in batches:
        for first, last, data, offsets in T.pieces(batch.column("text")):
            hashes, bounds = T.shingles(data, offsets, T.SPACED, WIDTH)
            samples = np.empty((last - first, SAMPLES), np.uint32)
            counts, keys = np.zeros(last - first, np.int64), []
            for k in range(last - first):
                own = T.distinct(hashes[bounds[k] : bounds[k + 1]])
                counts[k] = len(own)
                samples[k] = min_samples(own, _FACTORS)
                keys.append(
                    np.array([own.sum(dtype=np.uint64), T.mix(own).sum(dtype=np.uint64), len(own)]).tobytes()
                    if len(own) else None
                )
            bands = T.mix((samples[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), pa.array(counts),
                 pa.array(keys, pa.binary()), _lists(odd_sketches(samples)), _lists(bands.view(np.int64))],
                ["doc_id", "n_shingles", "set_key", "sketch", "bands"],
            )


def _shingle_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents in ``ids``.  A Bloom filter spares the other texts the way through the shuffle."""
    words = bloom.build(ids.select(F.xxhash64("doc_id")))

    def read(batches):
        for batch in batches:
            batch = batch.filter(pa.array(bloom.may_hold(words, batch.column("key").to_numpy())))
            for first, last, data, offsets in T.pieces(batch.column("text")):
                hashes, bounds = T.shingles(data, offsets, T.SPACED, WIDTH)
                own = [T.distinct(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(own, pa.list_(pa.int64()))],
                    ["doc_id", "shingles"],
                )

    keyed = texts.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return keyed.mapInArrow(read, "doc_id long, shingles array<long>").join(ids, "doc_id", "left_semi")


def _alike(x: str, y: str) -> Column:
    """Whether two sketched rows may reach the limit, by their set sizes and odd sketches."""
    differing = sum(
        F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(BITS // 64)
    )
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b)) & (differing <= most_differing_bits(LEAST_ESTIMATE))


def _linked(x: str, y: str) -> Column:
    """Whether two full shingle sets reach the limit."""
    common = F.size(F.array_intersect(x, y))
    return (100 + PERCENT) * common >= PERCENT * (F.size(x) + F.size(y))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the limit."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(_linked("set_a", "set_b")).select("a", "b")


def link_groups(
    group: np.ndarray, left: np.ndarray, sketches: np.ndarray, bands: np.ndarray, sets: list[np.ndarray], band: int = 0
) -> list[tuple[int, int]]:
    """Links (places of two members) that join the groups of a block as far as they belong together.

    Members of the ``left`` block are compared with all others, or with each other if there are no others.  A pair that already
    shares one of the first ``band`` bands is compared there and not here.
    """
    group, size = group.copy(), np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(int(codes.max()) + 1 if len(codes) else 0, bool)
    names, counts = np.unique(group, return_counts=True)
    outside = group != names[counts.argmax()]  # a pair of two groups has a member outside the largest
    most, found, both = most_differing_bits(LEAST_ESTIMATE), [], left.all()
    for k in np.flatnonzero(outside):
        other = group != group[k]
        if both:
            other[:k] &= ~outside[:k]
        else:
            other &= left != left[k]
            if not left[k]:
                other &= ~outside
        near = np.flatnonzero(other)
        near = near[100 * np.minimum(size[near], size[k]) >= PERCENT * np.maximum(size[near], size[k])]
        near = near[np.bitwise_count(sketches[near] ^ sketches[k]).sum(axis=1) <= most]
        near = near[~(bands[near, :band] == bands[k, :band]).any(axis=1)]
        if not len(near):
            continue
        marked[codes[starts[k] : starts[k + 1]]] = True
        ends = np.cumsum(size[near])
        at = np.arange(ends[-1]) + np.repeat(starts[near] - ends + size[near], size[near])
        common = np.add.reduceat(marked[codes[at]], ends - size[near], dtype=np.int64)
        marked[codes[starts[k] : starts[k + 1]]] = False
        for j in near[(100 + PERCENT) * common >= PERCENT * (size[near] + size[k])]:
            if group[j] != group[k]:
                found.append((int(k), int(j)))
                group[group == group[j]] = group[k]
    return found


def _link_blocks(batches):
    for batch in batches:
        rows = []
        for k, band in enumerate(batch.column("band_no").to_pylist()):
            members = batch.column("members").slice(k, 1).flatten()
            group, left, ids = (members.field(c).to_numpy(zero_copy_only=False) for c in ("group", "left", "doc_id"))
            n = len(ids)
            sketches, bands = (members.field(c).flatten().to_numpy().reshape(n, -1) for c in ("sketch", "bands"))
            shingles = members.field("shingles")
            flat, offsets = shingles.flatten().to_numpy(), shingles.offsets.to_numpy()
            sets = np.split(flat, (offsets[1:-1] - offsets[0]))
            rows += [sorted((int(ids[a]), int(ids[b]))) for a, b in link_groups(group, left, sketches.view(np.uint64), bands, sets, band)]
        if rows:
            a, b = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _across_groups(texts: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different groups in buckets of three or more texts, compared block by block."""
    placed = texts.join(groups, texts.doc_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("group"), F.posexplode("bands").alias("band_no", "band")
    )
    mixed = placed.groupBy("band_no", "band").agg(
        F.count("*").alias("size"), F.min("group").alias("low"), F.max("group").alias("high"), F.sum("n_shingles").alias("shingles")
    ).where("size > 2 and low < high")
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (
        placed.join(mixed.select("band_no", "band", blocks.alias("blocks")), ["band_no", "band"])
        .select("doc_id", "group", "band_no", "band", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    )
    member = F.struct("group", (F.col("own") <= F.col("other")).alias("left"), "doc_id", "sketch", "bands", "shingles")
    met = (
        pairs.join(texts.select("doc_id", "sketch", "bands"), "doc_id").join(sets, "doc_id")
        .groupBy("band_no", "band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(F.collect_list(member).alias("members"))
    )
    return met.select("band_no", "members").mapInArrow(_link_blocks, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct five-word shingles (A-Z lower-cased, words
    split at white space) have a Jaccard similarity of 0.75 or more.  ``component_id`` is the least
    doc_id that links lead to, and ``kept`` marks that document.

    A text of fewer than five words is one shingle.  A null or blank text has no shingle and no
    links.  A row without doc_id has a null component and is kept.  Repeated rows of one doc_id are
    judged alike.  Texts of any length are compared whole.  An empty table gives an empty result.
    """
    T.limit_batches(documents.sparkSession)
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(narrow.mapInArrow(_sketch, _SKETCHED), "sketches")
    first = sketched.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("text_id"))
    # copies of a text may be many: only their numbers go through this join, and sketches stay with the first copy
    placed = stored(
        sketched.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("text_id", "doc_id").alias("text_id")),
        "texts",
    )
    kept = sketched.join(first.select(F.col("text_id").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    texts = stored(kept.select("doc_id", "n_shingles", "sketch", "bands").dropDuplicates(["doc_id", "sketch"]), "sketches")
    bands = texts.select("doc_id", F.explode("bands").alias("band"))
    ends = bands.groupBy("band").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("size")
    ).where("least < most")
    near = stored(
        bands.join(ends.hint("merge"), "band").groupBy("doc_id").agg(
            F.min("least").alias("least"), F.max("most").alias("most"),
            F.collect_set(F.when((F.col("size") == 2) & (F.col("doc_id") < F.col("most")), F.col("most"))).alias("partners"),
        ), "near",
    )
    involved = near.select("doc_id")
    tried = near.select(F.col("least").alias("a"), F.col("doc_id").alias("b")).unionByName(
        near.select(F.col("doc_id").alias("a"), F.explode(F.array_append("partners", F.col("most"))).alias("b"))
    ).where("a < b").distinct()
    sets = stored(_shingle_sets(narrow, involved), "sets")

    likely = (
        tried.join(texts.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(texts.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_alike("x", "y")).select("a", "b")
    )
    links = stored(_confirmed(likely, sets), "links")
    groups = groups_of(links)
    more = stored(_across_groups(texts.join(involved, "doc_id", "left_semi"), sets, groups), "links")
    if not more.isEmpty():
        groups = groups_of(links.unionByName(more))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "text_id"))
    return placed.join(groups, placed.text_id == groups.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate group; all its columns stay.

    Of repeated rows with one doc_id all stay or all go.
    """
    dropped = near_duplicate_groups(documents).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
