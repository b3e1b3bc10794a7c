"""Operators against plain versions, on texts of several megabytes and on empty tables; all texts are made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from covary.llm import languages, licenses, mixing, near_duplicates, page_text, quality, sharding, toxicity, url_rules

DOCS = "doc_id long, text string, source string, lang string"


def test_licence_notices_match_plain_search(spark):
    """Texts of notice words in any order, with separators and characters beyond ASCII between and inside words."""
    rnd = random.Random(11)
    parts = [*licenses.NOTICES, *licenses.NOTICES, *" ".join(licenses.NOTICES).split(), "é", "versión", "2x"]
    texts = ["".join(rnd.choice([p, p.upper(), p.title()]) + rnd.choice([" ", "\n", ", ", "-", "", "\x00"]) for p in rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(300)]

    def search(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(k, label) for phrase, label in licenses.NOTICES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        at = [k for k, _ in places]
        return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))

    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [search(t) for t in texts]
    assert sum(r.n_base > 1 for r in found) > 100


def test_language_labels_are_the_best_of_all():
    """Every labelling of short texts in three languages is tried."""
    model = languages.LanguageModel(["a", "b", "c"], np.zeros((2 << languages.BUCKET_BITS, 3)), np.ones((languages.SCRIPTS, 3)))
    rng = np.random.default_rng(12)
    first = np.concatenate([[0], np.cumsum(rng.integers(0, 7, 60))])
    scores = rng.normal(0, 12, (first[-1], 3)).astype(np.float32)
    labels = model.label(scores, first)

    def total(own, chosen):
        return sum(own[k, y] for k, y in enumerate(chosen)) - languages.SWITCH * sum(x != y for x, y in itertools.pairwise(chosen))

    for a, b in itertools.pairwise(first):
        best = max(total(scores[a:b], chosen) for chosen in itertools.product(range(3), repeat=b - a))
        assert total(scores[a:b], labels[a:b]) == pytest.approx(best, abs=1e-3)


def test_mix_matches_closed_form(spark):
    """With the greatest and the least share p and q, the limit m is met by the exponent 1 - ln m / ln(p / q)."""
    rnd = random.Random(13)
    rows = [(k, " ".join(["w"] * rnd.randint(1, 30)), rnd.choices(["a", "b", "c", None], [60, 25, 10, 5])[0], None) for k in range(2500)]
    tokens = Counter()
    for _, text, source, _ in rows:
        tokens[source] += len(text.split())
    most, least = max(tokens.values()), min(tokens.values())
    for limit in (1.0, 1.7, 3.0):
        power = -math.log(limit) / math.log(most / least)
        mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), most_readings=limit).collect()
        read = Counter()
        for r in mixed:
            read[r.source] += len(r.text.split())
        for source, n in tokens.items():
            assert read[source] == pytest.approx(n * (n / most) ** power, abs=31)
        times = Counter(r.doc_id for r in mixed)
        assert set(times) == {k for k, *_ in rows} and max(times.values()) <= math.ceil(limit)


@pytest.fixture(scope="module")
def long_texts(spark):
    """Two texts of 300,000 words that differ in one of them and end in a licence notice, and short ones."""
    rnd = random.Random(14)
    words = ["".join(rnd.choices("abcdefghij", k=6)) for _ in range(300_000)]
    texts = [" ".join([*words, "under the mit license"]), " ".join([*words[:150_000], "changed", *words[150_001:], "under the mit license"])]
    texts += [" ".join(rnd.choices(words, k=40)) for _ in range(40)]
    return [(k, text, "a", "one") for k, text in enumerate(texts)]


def test_very_long_texts_are_judged_whole(spark, long_texts):
    docs = spark.createDataFrame(long_texts, DOCS).repartition(4, "doc_id")
    size, n = len(long_texts[0][1]), 300_004

    def rows(found):
        return {r.doc_id: r for r in found.where("doc_id < 2").collect()}

    groups = rows(near_duplicates.near_duplicate_groups(docs))
    assert [(groups[k].n_shingles, groups[k].component_id) for k in (0, 1)] == [(n - 4, 0)] * 2
    notices = rows(licenses.scan_licenses(docs))
    assert (notices[0].n_words, notices[0].n_base, notices[0].last_word) == (n, 1, n - 4)
    counts = rows(quality.judge_quality(docs))
    assert (counts[0].n_words, counts[0].word_chars) == (n, size - n + 1)
    spans = rows(languages.identify_languages(docs, languages.learn_languages(docs)))
    assert spans[0].lang_pred == "one" and spans[0].spans[0].last_word == n - 1
    shards = rows(sharding.assign_shards(docs, 1_000_000))
    assert shards[0].shard != shards[1].shard and len(shards[0].text) == size
    assert {len(r.text) for r in mixing.mix_sources(docs).where("doc_id = 0").collect()} == {size}


def test_toxic_words_at_the_end_of_a_very_long_text(spark, long_texts):
    """The made-up word ``grubbish`` stands for toxic ones."""
    short = [(k, f"{text} {'grubbish ' * 3 if k % 2 else ''}") for k, text, *_ in long_texts[2:]]
    marks = spark.createDataFrame([(k, k % 2) for k, _ in short], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(short, "doc_id long, text string"), marks)
    long = spark.createDataFrame([(0, long_texts[0][1] + " grubbish grubbish")], "doc_id long, text string")
    found = toxicity.score_toxicity(long, model).first()
    assert found.spans[-1].last_word == 300_005 and 0 <= found.score <= 1


def test_very_long_pages_and_addresses(spark, long_texts):
    text = long_texts[0][1]
    pages = spark.createDataFrame([(0, "http://example.org/es/" + "x" * 1_000_000, f"<nav>Menu</nav><article><p>{text}</p><p>End</p></article>")], "page_id long, url string, html string")
    assert page_text.extract_page_text(pages).first().text == f"{text}\nEnd"
    judged = url_rules.judge_urls(pages, url_rules.site_rules(spark)).first()
    assert (judged.rule, judged.verdict, len(judged.path)) == ("example.org/es/", "block", 1_000_004)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    some = spark.createDataFrame([(k, "word " * 9 + str(k % 2), "a", "one") for k in range(40)], DOCS)
    learned = toxicity.learn_toxicity(some, some.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    for found in (
        licenses.scan_licenses(docs), languages.identify_languages(docs, languages.learn_languages(some)), page_text.extract_page_text(pages),
        toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, marks)), toxicity.score_toxicity(docs, learned),
    ):
        assert found.count() == 0
