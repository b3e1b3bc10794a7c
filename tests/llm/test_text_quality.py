"""Quality model: class prior, held-out accuracy and odd rows; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from covary.llm import text_quality as Q

DOCS = "doc_id long, text string"


def made_up(rnd, good):
    words = ["".join(rnd.choices("abcdefghilmnorst", k=rnd.randint(2, 8))) for _ in range(rnd.randint(20, 120))]
    if good:
        return " ".join(w + "," * (rnd.random() < 0.1) for w in words).capitalize() + "."
    return rnd.choice([lambda: " ".join(w + "$$$" for w in words), lambda: " | ".join(words), lambda: " ".join(words[:1] * 60)])()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    return [(k, made_up(rnd, k % 4 > 0), k % 4 > 0) for k in range(1600)]


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t, _ in texts], DOCS)
    labels = spark.createDataFrame([(k, 1) for k, _, good in texts if good and k % 3 == 0], "doc_id long, quality int")
    return Q.learn_quality(docs, labels)


def test_prior_and_accuracy_without_any_bad_label(spark, texts, model):
    assert model.prior == pytest.approx(0.75, abs=0.08)
    docs = spark.createDataFrame([(k, t) for k, t, _ in texts], DOCS).where(Q.held_out(F.col("doc_id")))
    found = {r.doc_id: r.score for r in Q.score_quality(docs, model).collect()}
    assert 300 < len(found) < 500
    assert np.mean([(found[k] >= 0.7) == good for k, _, good in texts if k in found]) > 0.97


def test_odd_rows(spark, model):
    long = "A sentence like any other, told again. " * 50_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x"), (None, "Some words."), (5, long), (5, long)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("taken"))
    found = [(r.doc_id, r.score) for r in Q.score_quality(docs, model).collect()]
    assert [k for k, _ in found] == [k for k, _ in rows] and all(0 <= score <= 1 for _, score in found)
    assert found[0][1] < 0.01 and found[1][1] < 0.01 and found[5] == found[6]
    assert Q.score_quality(docs.limit(0), model).count() == 0


def test_too_little_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(k, t) for k, t, _ in texts[:50]], DOCS)
    assert Q.learn_quality(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")) is None
    assert Q.learn_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")) is None
    assert {r.score for r in Q.score_quality(docs, None).collect()} == {0.5}


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    import pyarrow as pa

    texts = ["One text. 123", "", "zwei Wörter\n\n", "a a a b"]
    together = [Q.describe(d, o) for _, _, d, o in Q.T.pieces(pa.array(texts))][0]
    for k, text in enumerate(texts):
        alone = [Q.describe(d, o) for _, _, d, o in Q.T.pieces(pa.array([text]))][0]
        assert np.allclose(alone[0], together[k], atol=1e-6)
