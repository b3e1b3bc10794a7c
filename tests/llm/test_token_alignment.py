"""Token alignment against a plain loop over each text's tokens; all texts are made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from covary.llm import token_alignment as A

TEXTS = [
    "The quick brown fox; the lazy dog.", "the the the", "Größe, naïve café 東京 🦊  x", "def f(x):\n\treturn  x**2\n", "<|endoftext|> and <s> are text here",
    " leading", "a▁b", "\x00 control", "", None, "same text", "same text", "x" * 3000, "many words " * 2000,
]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def known(folder):
    return A.Tokenizers.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def test_alignment_matches_brute_force(spark, folder, known):
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    wanted, count = [], Counter()
    for text in TEXTS:
        a, b = (plain.encode(f" {text}", add_special_tokens=False).ids, known.processor.encode(text)) if text else ([], [])
        if b"".join(known.bytes_b[k] for k in b) != f" {text}".encode():
            a, b = [], []
        ends = {len(b"".join(known.bytes_b[k] for k in b[: j + 1])): j + 1 for j in range(len(b))} if len(b) < 200 else dict(zip(np.cumsum([len(known.bytes_b[k]) for k in b]).tolist(), range(1, len(b) + 1)))
        at, links, groups, before = 0, [], [], (0, 0)
        for i, k in enumerate(a):
            at += len(known.bytes_a[k])
            if at in ends:
                groups.append("|".join(",".join(map(str, part)) for part in (a[before[0] : i + 1], b[before[1] : ends[at]])))
                links.append((k, b[ends[at] - 1]))
                before = i + 1, ends[at]
        count.update(links)
        wanted.append((len(a), len(b), links, ";".join(groups)))
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5).selectExpr("*", "1 AS a", "2 AS node")
    found = {r.doc_id: r for r in A.align_tokens(docs, known).collect()}
    assert len(found) == len(TEXTS)
    for k, (n_a, n_b, links, groups) in enumerate(wanted):
        assert tuple(found[k])[1:] == (
            n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups
        )


def test_empty_table(spark, known):
    assert A.align_tokens(spark.createDataFrame([], "doc_id long, text string"), known).count() == 0


def test_every_character_is_split_alike(folder, known):
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    plain.encode_special_tokens = True
    characters = [chr(c) for c in range(0x3400) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(characters), 1000):
        text = "".join(f"a{c}b1{c}2 {c} !{c}\n" for c in characters[k : k + 1000])
        assert known.encoder.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids


def test_slots_are_a_minimal_perfect_hash():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 48, 20_000))
    slots = A.PairSlots(keys)
    assert sorted(slots.find(keys)) == list(range(len(keys)))
    assert (slots.find(keys + (1 << 50)) == -1).all()
    assert len(A.PairSlots(keys[:0]).find(keys)) == len(keys)
