"""The factorization machine: pairs of terms that a sum of weights can't tell, and held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from decklens.llm import jobs, toxicity
from decklens.sources.tables import read_table


def test_pairs_of_terms_are_learned():
    """Made-up texts: ``rude`` and ``group`` are toxic together only, so their own weights say little."""
    rng = np.random.default_rng(1)
    filler = [f"w{i}" for i in range(60)]
    text = lambda *words: " ".join([*rng.choice(filler, 8), *words])
    texts = [text(*words) for _ in range(300) for words in (("rude",), ("group",), ("rude", "group"), ())]
    sets = list(toxicity.term_sets(pa.array(texts)))
    model = toxicity.train(sets, [0, 0, 1, 0] * 300)
    score = lambda *words: np.mean([model.score(s) for s in toxicity.term_sets(pa.array([text(*words) for _ in range(50)]))])
    assert score("rude", "group") > 0.8 and max(score("rude"), score("group"), score()) < 0.2


def test_terms_are_words_and_their_beginnings():
    sets = list(toxicity.term_sets(pa.array(["Hello, you!", "hello you", None, "...", "helloween"])))
    assert list(sets[0]) == list(sets[1]) and len(sets[2]) == len(sets[3]) == 0
    assert len(np.intersect1d(sets[1], sets[4])) == 1  # "hell"


def test_margin_is_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    weights, vectors = rng.normal(size=6), rng.normal(size=(6, 3))
    plain = sum(weights) + sum(vectors[i] @ vectors[j] for i in range(6) for j in range(i))
    assert np.isclose(toxicity.margin(weights, vectors), plain)


def test_toxicity_of_held_out_documents(spark):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.document_toxicity(spark, large_dir).join(read_table(spark, large_dir, "labels"), "doc_id").where("held_out").toPandas()
    toxic, clean = rows[rows["toxic"] == 1], rows[rows["toxic"] == 0]
    assert toxic["predicted"].mean() > 0.75 and clean["predicted"].mean() < 0.01


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "x " * 100_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(docs, labels) is None
    assert [r.score for r in toxicity.score_toxicity(spark, docs, None).collect()] == [0.5] * 4
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(2, 1)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(spark, docs, model).where(F.col("score").between(0, 1)).count() == 4
    assert toxicity.score_toxicity(spark, docs.limit(0), model).count() == 0
