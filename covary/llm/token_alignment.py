"""Tokens of two tokenizers aligned over the bytes of each text, with corpus-wide counts of linked tokens.

1. Every text is encoded by both tokenizers once.  Where tokens of both end at the same byte, they are linked, and these
   places cut the tokens into groups.
2. Linked tokens end alike, so one's bytes are an ending of the other's.  That bounds the distinct pairs by the two vocabularies,
   whatever the corpus.  A minimal perfect hash gives each pair a slot, and the pair kept in the slot is verified on each look-up.
3. Every task counts its links in a dense vector over the slots.  The vectors are added up as a tree, a few at a time.
4. A second pass aligns the documents again and looks up the counts of their links.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import flat_text as T
from covary.llm.storage import new_folder, stored

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Slots of a vector that travel together, and vectors that one task adds up.
BLOCK, FAN = 1 << 16, 16
#: Tokens that are aligned at once; the texts that reach them are still taken whole.
PIECE_TOKENS = 1 << 18
PAIR = np.int64(1 << 32)

_ENCODED = "doc_id long, a array<int>, b array<int>"
_COUNTED = "node long, block int, counts array<long>"
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary (bytes of each token, by rank) and a sentence-piece model, as they travel to executors."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def load(cls, byte_bpe: str, pieces: str) -> Tokenizers:
        """From a tokenizer's JSON file and a sentence-piece model file; special tokens are left out."""
        with open(byte_bpe, encoding="utf-8") as file:
            described = json.load(file)
        special, byte = {t["id"] for t in described["added_tokens"]}, printable_bytes()
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in described["model"]["vocab"].items() if k not in special}
        with open(pieces, "rb") as file:
            return cls(ranks, file.read())

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        out = [b""] * (max(self.ranks.values()) + 1)
        for token, k in self.ranks.items():
            out[k] = token
        return out

    @cached_property
    def bytes_b(self) -> list[bytes]:
        model = self.processor
        return [
            bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        ]

    def __reduce__(self):
        return Tokenizers, (self.ranks, self.model)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Tokens of a space and the text; none if the text is null or empty or if its tokens don't hold exactly these bytes."""
        if not text:
            return [], []
        whole = f" {text}"
        a, b = self.encoder.encode_ordinary(whole), self.processor.encode(text, num_threads=1)
        data = whole.encode()
        same = data == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def linkable(self) -> np.ndarray:
        """Every pair of tokens that can end together: one's bytes are an ending of the other's."""
        by_bytes: tuple[dict, dict] = {}, {}
        for known, tokens in zip(by_bytes, (self.bytes_a, self.bytes_b), strict=True):
            for k, token in enumerate(tokens):
                known.setdefault(token, []).append(k)
        pairs = {(a, b) for a, token in enumerate(self.bytes_a) for k in range(len(token)) for b in by_bytes[1].get(token[k:], ())}
        pairs |= {(a, b) for b, token in enumerate(self.bytes_b) for k in range(len(token)) for a in by_bytes[0].get(token[k:], ())}
        pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return pairs[:, 0] * PAIR + pairs[:, 1]


class PairSlots:
    """Minimal perfect hash of distinct keys, which gives each a slot of its own from 0 to n - 1.

    Each level has two places for every key left over by the level before; keys alone at their place stay there.  A key's slot
    is the number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest, taken = keys, 0
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1).astype(np.int32))
            taken += int(alone.sum())
            rest = rest[~alone[place]]
        self.keys = np.empty(len(keys), np.int64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (T.mix(T.mix(keys.astype(np.uint64) + np.uint64(level + 1)) ^ np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for k, level in enumerate(self.levels):
            found = level[self._place(keys[rest], k, len(level))]
            slots[rest] = found
            rest = rest[found < 0]
            if not len(rest):
                break
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for a key that has none."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.keys[slots[known]] == keys[known]
        return np.where(known, slots, -1)


@dataclass
class Links:
    """The tokens of some texts, one text behind the other, and where tokens of both kinds end together."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    last_a: np.ndarray  # the tokens that end each group
    last_b: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, length_a: np.ndarray, length_b: np.ndarray) -> Links:
        tokens, firsts = [], []
        for name in "ab":
            column = batch.column(name)
            bounds = column.offsets.to_numpy()
            tokens.append(column.flatten().to_numpy())
            firsts.append((bounds - bounds[0]).astype(np.int64))
        ends_a, ends_b = (np.cumsum(length[ids]) for length, ids in zip((length_a, length_b), tokens, strict=True))
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        return cls(*tokens, *firsts, last_a, last_b)

    def pairs(self) -> np.ndarray:
        return self.a[self.last_a] * PAIR + self.b[self.last_b]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of a value for every link."""
        total = np.concatenate([[0], np.cumsum(values)])
        at = np.searchsorted(self.last_a, self.first_a)
        return total[at[1:]] - total[at[:-1]]

    def described(self, names: np.ndarray, size_a: int, size_b: int) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``names`` are the :func:`signed_names` of both vocabularies."""
        ends_a, ends_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        ends_a[self.last_a] = ends_b[self.last_b] = True
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        order = np.empty(len(self.a) + len(self.b), np.int64)
        before_b = np.concatenate([[0], self.last_b + 1])[group_a] if len(self.a) else group_a
        order[np.arange(len(self.a)) + before_b] = self.a + size_a * ends_a
        order[np.arange(len(self.b)) + self.last_a[group_b] + 1] = self.b + 2 * size_a + size_b * ends_b
        signs = names[order].view(np.uint8)
        used = signs != 0
        lengths = np.bitwise_count(used.view(np.uint64))  # a true byte has one bit
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[self.first_a + self.first_b].tolist()
        whole = signs[used].tobytes().decode("ascii")
        return [whole[x : max(x, y - 1)] for x, y in zip(ends[:-1], ends[1:], strict=True)]


def signed_names(size_a: int, size_b: int) -> np.ndarray:
    """The number of each token (of up to seven digits) with each sign that may follow it: ASCII bytes, filled up with zeros to eight."""
    names = [f"{k}{sign}" for size, signs in ((size_a, ",|"), (size_b, ",;")) for sign in signs for k in range(size)]
    return np.array(names, "S8").view(np.uint64)


def _pieces(batches):
    """Encoded texts (doc_id, a, b) in turn, a few at a time."""
    for batch in batches:
        ends = sum(batch.column(name).offsets.to_numpy().astype(np.int64) for name in "ab")
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE_TOKENS, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def _lengths(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


def encode(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens of each document by both tokenizers: doc_id, a, b."""

    def run(batches):
        for batch in batches:
            for first, last, _, _ in T.pieces(batch.column("text")):
                rows = [tokenizers.encode(text) for text in batch.column("text").slice(first, last - first).to_pylist()]
                a, b = (pa.array(x, pa.list_(pa.int32())) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), a, b], ["doc_id", "a", "b"])

    return documents.mapInArrow(run, _ENCODED)


def _add(table: pa.Table) -> pa.Table:
    """The sum of a few vectors of one block."""
    counts = np.sum([row.values.to_numpy() for row in table.column("counts")], axis=0)
    return pa.table({"node": table.column("node")[:1], "block": table.column("block")[:1], "counts": pa.array([counts], pa.list_(pa.int64()))})


def count_links(encoded: DataFrame, lengths: tuple[np.ndarray, np.ndarray], slots: PairSlots) -> np.ndarray:
    """How many links of all documents join the pair of each slot."""

    def run(batches):
        counts = np.zeros(len(slots.keys), np.int64)
        for batch in _pieces(batches):
            found = slots.find(Links.of(batch, *lengths).pairs())
            if (found < 0).any():
                raise ValueError("linked tokens without a slot")
            counts += np.bincount(found, minlength=len(counts))
        if counts.any():
            blocks = [counts[k : k + BLOCK] for k in range(0, len(counts), BLOCK)]
            node = np.full(len(blocks), TaskContext.get().partitionId(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array(blocks, pa.list_(pa.int64()))], ["node", "block", "counts"]
            )

    vectors = stored(encoded.mapInArrow(run, _COUNTED), "link_counts")
    while (vectors.agg(F.max("node")).first()[0] or 0) > 0:
        near = vectors.withColumn("node", F.floor(F.col("node") / FAN))
        vectors = stored(near.groupBy("node", "block").applyInArrow(_add, _COUNTED), "link_counts")
    total = np.zeros(len(slots.keys), np.int64)
    for row in vectors.collect():  # one vector, as long as the vocabularies allow
        total[row.block * BLOCK : row.block * BLOCK + len(row.counts)] = row.counts
    return total


def align_tokens(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    ``n_a`` and ``n_b`` count the tokens of both tokenizers.  A link's count tells how many links of all documents join the same
    two tokens; ``count_sum`` adds up these counts, and ``n_best`` counts the links that no other pair with the same second token
    surpasses.  ``groups`` lists the tokens as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one that the tokenizers don't give back byte for byte, has no tokens.  Texts of any length are
    encoded whole.  Repeated rows each count; an empty table gives an empty result.  Other columns are not read.
    """
    spark = documents.sparkSession
    T.limit_batches(spark, 1 << 24)
    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_folder(spark, "tokens")
    encode(narrow, tokenizers).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.schema(_ENCODED).parquet(path)

    slots = PairSlots(tokenizers.linkable())
    lengths = _lengths(tokenizers.bytes_a), _lengths(tokenizers.bytes_b)
    counts = count_links(encoded, lengths, slots)
    best = np.zeros(len(lengths[1]), np.int64)
    np.maximum.at(best, slots.keys % PAIR, counts)

    def run(batches):
        sizes = len(lengths[0]), len(lengths[1])
        names = signed_names(*sizes)
        for batch in _pieces(batches):
            links = Links.of(batch, *lengths)
            pairs = links.pairs()
            count = counts[slots.find(pairs)]
            groups = links.per_text(np.ones(len(pairs), np.int64))
            columns = [np.diff(links.first_a), np.diff(links.first_b), groups, groups, links.per_text(count == best[pairs % PAIR]), links.per_text(count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns), pa.array(links.described(names, *sizes), pa.string())],
                [c.split()[0] for c in _ALIGNED.split(", ")],
            )

    return encoded.mapInArrow(run, _ALIGNED)


def run_align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of every document of the ``documents`` table; the groups come as a SHA-256 digest.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    known = Tokenizers.load(os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), known).withColumn("groups_sha256", digest).drop("groups")
