"""Toxicity on made-up texts: unseen documents, unseen misspellings and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mortalis.llm import toxicity

SCHEMA = "doc_id long, text string, score double, _toxic string"
RUDE = ["gronkhead", "blarfface", "snotwick"]  # invented insults


VOCABULARY = ["".join(random.Random(i).choices("abcdefghilmnoprstu", k=2 + i % 7)) for i in range(2000)]


def text(draw, rude=()):
    words = draw.choices(VOCABULARY, k=draw.randint(5, 80))
    for word in rude:
        words.insert(draw.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(5)
    rows = [(i, text(draw, draw.sample(RUDE, 2) if i % 4 == 0 else ()), 0.0, "") for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    return toxicity.train(spark.createDataFrame(rows + [(4, None, 0.0, "")], SCHEMA), labels)


def test_finds_unseen_texts_and_misspellings(spark, model):
    draw = random.Random(6)
    rude = [["Gronkhead,"], ["blarfface!"], ["snotwick"], ["gronkheadz"], ["blarrfface"], ["snotwickk"]] * 20
    rows = [(i, text(draw, words), 0.5, "x") for i, words in enumerate(rude + [[]] * 200)]
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert len(found) == len(rows)
    toxic = np.array([found[i].score >= toxicity.THRESHOLD for i in range(len(rows))])
    rates = toxic[:120].reshape(-1, 6).mean(0)
    assert rates[:3].mean() > 0.9 and rates[3:].mean() > 0.5 and toxic[120:].mean() < 0.05, rates
    worst = [rows[i][1].split()[found[i].first_word:][:toxicity.PASSAGE] for i in range(120) if toxic[i]]
    assert np.mean([any(w in passage for w in sum(rude, [])) for passage in worst]) > 0.95


def test_score_equals_averaged_embeddings(spark, model):
    """A short text's softmax, computed from the embeddings themselves."""
    words = toxicity.read_words(pa.array(["you snotwick"]))
    means = [model.embeddings[words.gram[words.owner == w]].mean(0) for w in (0, 1)]
    logits = np.mean(means, 0) @ model.weights + model.biases
    found = toxicity.score(spark.createDataFrame([(1, "you snotwick", 0.0, "")], SCHEMA), model).first().score
    assert found == pytest.approx(np.exp(logits[1]) / np.exp(logits).sum(), rel=1e-4)


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "no id"), (5, "same"), (5, "same"), (6, "x" * 100_000), (7, "la " * 50_000)]
    found = toxicity.score(spark.createDataFrame([(*r, 0.0, "") for r in rows], SCHEMA), model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2, 3)}) == 1
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a text", 0.0, ""), (2, "more", 0.0, "")], SCHEMA)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert toxicity.score(docs, toxicity.train(docs, known)).agg(F.max("score")).first()[0] < toxicity.THRESHOLD


def test_held_out_ids(spark):
    ids = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", toxicity.held_out().alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in ids)
