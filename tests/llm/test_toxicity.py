import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table
from skygrid.llm.toxicity import ExampleIndex, ToxicitySettings, score_toxicity


def test_nearest_examples_equal_a_full_search():
    """Random vectors, made up for the test, with repeated examples and so with ties."""
    draw, s = np.random.default_rng(5), ToxicitySettings(block=4, neighbours=6)
    index = ExampleIndex([str(k) for k in range(40)], np.ones(40), s)

    def vector():
        terms = np.sort(draw.choice(40, draw.integers(1, 8), replace=False))
        weights = draw.random(len(terms)) + 0.1
        return terms, weights / np.sqrt(1 + (weights**2).sum())

    rows = [vector() for _ in range(150)]
    rows += rows[:30]
    index.fill([{"doc_id": k, "toxic": k % 2, "terms": t, "weights": w} for k, (t, w) in enumerate(rows)], 10, 1)
    dense = np.zeros((len(rows), 41))
    for k, (t, w) in enumerate(rows):
        dense[k, t], dense[k, 40] = w, np.sqrt(1 - (w**2).sum())
    for _ in range(200):
        terms, weights = vector()
        query = np.zeros(41)
        query[terms], query[40] = weights, np.sqrt(1 - (weights**2).sum())
        cosines = np.where(dense[:, terms].any(axis=1), dense @ query, -1)
        best = np.lexsort((np.arange(len(rows)), -cosines.round(12)))[:6]
        examples, near = index.nearest(terms, weights)
        assert examples.tolist() == best[cosines[best] > 0].tolist()
        assert np.allclose(near, cosines[examples])


def test_labels_kept_out_of_training(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(spark, docs, labels).where("held_out").join(labels, "doc_id")
    counts = scored.groupBy("toxic").agg(F.count("*").alias("all"), F.sum("predicted").alias("found")).collect()
    clean, toxic = sorted((r["toxic"], r["all"], r["found"]) for r in counts)
    assert toxic[2] >= 0.85 * toxic[1]
    assert clean[2] <= 0.01 * clean[1]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented insults in invented texts, made up for the test."""
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choice("abcdefgh") * 3 for _ in range(40)) + (" Zonk blarg" if k % 4 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 0.0) for i, t in rows], "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(k, int(k % 4 == 0), "x") for k in range(400)] + [(8, 0, "x"), (1, None, "x"), (None, 1, "x"), (2, 7, "x")], "doc_id long, toxic int, text string")
    return docs, labels


def test_odd_texts(spark, corpus, texts):
    docs, labels = corpus
    odd = texts.select((F.col("doc_id") + 2000).alias("doc_id"), "text").unionAll(docs.select("doc_id", "text"))
    odd = odd.unionAll(spark.createDataFrame([(1000, "w " * 50_000 + "zonk"), (1001, "ZONK. BLARG!")], odd.schema))
    found = score_toxicity(spark, odd, labels).collect()
    assert len(found) == odd.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    by_id = {r.doc_id: r for r in found}
    assert by_id[1001].predicted == 1 and by_id[1001].evidence[0].toxic == 1
    assert all(by_id[i].predicted == 0 for i in (2003, 2004, 2005, 2006, None))


def test_nothing_to_learn_from(spark, corpus):
    docs, labels = corpus
    assert {(r.score, r.predicted) for r in score_toxicity(spark, docs, labels.where("toxic = 0")).collect()} == {(0.0, 0)}
    assert score_toxicity(spark, docs.limit(0), labels).count() == 0
