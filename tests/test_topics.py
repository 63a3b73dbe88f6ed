"""Embeddings learned from a small corpus with two planted topics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from medmatch.operators import enrich as E
from medmatch.operators.topics import BUCKETS, TopicEmbedder, buckets_of, learn_topics
from medmatch.sources.tables import Sources

HEART = "심장 혈관 부정맥 stent 판막 심전도 순환기 혈압".split()
SKIN = "피부 레이저 여드름 laser 미용 보톡스 흉터 모발".split()
COMMON = "병원 의사 채용 근무 모집 the".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up postings: every text holds the common words and three words of one topic."""
    rng = np.random.default_rng(3)
    texts = [" ".join([*COMMON, *rng.choice(topic, 3, replace=False)]) for topic in (HEART, SKIN) for _ in range(60)]
    return spark.createDataFrame([(x,) for x in [*texts, None, "", " .,! "]], "text string")


@pytest.fixture(scope="module")
def learned(corpus):
    return learn_topics(corpus, dimensions=4)


def cosine(a, b) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def test_texts_on_one_topic_come_before_texts_that_share_common_words(learned):
    heart, other_heart, skin = learned([" ".join([*COMMON, *HEART[:3]]), " ".join(HEART[3:6]), " ".join([*COMMON, *SKIN[:3]])])
    assert cosine(heart, other_heart) > 0.7
    assert cosine(heart, skin) < 0.5


def test_weights_and_axes_equal_a_plain_decomposition(corpus, learned):
    rows = [buckets_of(r.text, BUCKETS) for r in corpus.collect() if r.text]
    rows = [r for r in rows if r]
    held = np.zeros((len(rows), BUCKETS))
    for k, row in enumerate(rows):
        held[k, row] = 1
    weights = np.log((len(rows) + 1) / (held.sum(axis=0) + 1)) + 0.05
    assert np.allclose(learned.weights, weights)
    scaled = held * weights
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    _, sizes, axes = np.linalg.svd(scaled, full_matrices=False)
    assert np.allclose(np.linalg.norm(scaled @ learned.axes, axis=0), sizes[:4])
    assert np.allclose(np.abs(np.sum(learned.axes[:, :2] * axes[:2].T, axis=0)), 1)


def test_stored_model_and_odd_texts(spark, learned):
    again = TopicEmbedder.of_table(learned.table(spark))
    assert again(["심장 혈관"]) == learned(["심장 혈관"])
    assert learned(["", " .,! "]) == [None, None]
    rows = spark.createDataFrame([(1, "심장 혈관"), (2, None), (3, "심장 혈관"), (4, "?!")], "k int, t string")
    got = {r.k: r.vector for r in E.embed_table(rows, "k", "t", learned).collect()}
    assert got[1] == got[3] == learned.vector("심장 혈관")
    assert got[2] is None and got[4] is None


def test_empty_corpus_gives_a_usable_model(spark):
    empty = learn_topics(spark.createDataFrame([], "text string"), dimensions=4, buckets=8)
    assert len(empty.vector("심장")) == 4


def test_long_texts_reach_python_in_small_batches(spark, sf_dir):
    Sources(spark, sf_dir)
    texts = spark.range(3_000, numPartitions=1).select(F.repeat(F.lit("word "), 400).alias("text"))  # made up for the test
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n int").collect()
    assert sum(r.n for r in sizes) == 3_000 and max(r.n for r in sizes) < 1_000
