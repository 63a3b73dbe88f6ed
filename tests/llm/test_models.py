"""Tokenizer, language model and vector search against direct computations."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medmatch.llm import byte_bpe, ppm, vector_search


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    signs = [" ", " ", "  ", "\n", "\t", " ", "\x1c", "a", "the", "word", "'s", "12", "!", "é", "中文", "́", "<|endoftext|>"]
    return [None, "", " ", *["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(80)], "the word " * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, i % 4 > 0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-3:], "doc_id long, text string, training boolean, ids string")


def test_cut_words_keep_the_tokenizers_pieces():
    split = byte_bpe.Tokenizer({}).splitter()
    draw = random.Random(1)
    marks = [" ", "\n", " ", "a", "b'", "'s", "1", "\t", "é", "!", "\xa0", "\x1c", "\0"]
    for _ in range(20_000):
        text = "".join(draw.choices(marks[:draw.choice([7, 9, 13])], k=draw.randint(0, 12)))
        assert [piece for word in byte_bpe.cut_words(text) for piece in split(word)] == split(text)


@pytest.mark.parametrize("common", [0, 20, 1 << 18])
def test_ids_equal_the_tokenizers_and_decode_to_the_text(documents, texts, monkeypatch, common):
    monkeypatch.setattr(byte_bpe, "COMMON_PIECES", common)
    tokenizer = byte_bpe.Tokenizer.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encode = tokenizer.encoder()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encode(text) and bytes(row.decoded) == text.encode()


def test_pipeline_tokens_decode_to_the_text(spark, documents, texts):
    for row in corpus_pipeline.to_tokens(spark, documents, "").collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


class Trie:
    """Counts of the next byte by context, and the probabilities that follow from them one symbol at a time."""

    def __init__(self):
        self.nodes = defaultdict(Counter)

    def add(self, context, symbol):
        for start in range(len(context) + 1):
            self.nodes[context[start:]][symbol] += 1

    def log10_probability(self, context, symbol):
        total, known = 0.0, set()
        for start in range(len(context) + 1):
            node = self.nodes.get(context[start:], {})
            new = {s: n for s, n in node.items() if s not in known}
            if new:
                if symbol in new:
                    return total + log10(new[symbol] / (sum(new.values()) + len(new)))
                total += log10(len(new) / (sum(new.values()) + len(new)))
            known |= set(node)
        return total - log10(256 - len(known))


def running_steps(text):
    stream = ppm.START + b" ".join((text or "").encode().lower().split() + [b""]) + b" "
    return [(stream[i - 5:i], stream[i]) for i in range(5, len(stream))]


@pytest.mark.parametrize("common", [0, 50, 1 << 20])
def test_scores_equal_one_trie_over_all_training_texts(documents, texts, monkeypatch, common):
    monkeypatch.setattr(ppm, "COMMON_STEPS", common)
    monkeypatch.setattr(ppm, "CHUNK", 1000)
    training = [t for i, t in [*enumerate(texts), *list(enumerate(texts))[-3:]] if i % 4]
    counts = Counter(w for t in training for w in ppm.split_text(t or ""))
    trie = Trie()
    for text in training:
        for step in running_steps(text):
            trie.add(*step)
    total, distinct = sum(counts.values()), len(counts)
    rows = ppm.score_texts(documents, "training").collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        words = ppm.split_text(texts[row.doc_id] or "")
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert row.score == pytest.approx(sum(n * trie.log10_probability(*s) for s, n in Counter(running_steps(texts[row.doc_id])).items()))
    for context in list(trie.nodes)[:50]:
        assert sum(10 ** trie.log10_probability(context, s) for s in range(256)) == pytest.approx(1)


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(1, "red fox runs far " * 20, True), (2, "red fox runs far", False), (3, "far runs fox red", False)]
    scores = {r.doc_id: r.score for r in ppm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, training boolean"), "training").collect()}
    assert scores[2] > scores[3] + 1


def test_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 500)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))).tolist()
    vectors[100:130] = [vectors[100]] * 30
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0, 2.0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    usable = vector_search.searchable(frame)
    assert usable.count() == 1501
    found = vector_search.search(vector_search.build_index(usable), usable.where("id % 50 = 0")).collect()
    values = np.array(vectors)
    lengths, hits = np.linalg.norm(values, axis=1), 0
    for query in range(0, 1500, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        cosine = values @ values[query] / lengths / lengths[query]
        cosine[query] = -2
        hits += len({x[1] for x in own} & set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5].tolist()))
        assert [x[0] for x in own] == [1, 2, 3, 4, 5] and all(abs(cosine[k] - s) < 1e-12 for _, k, s in own)
    assert hits >= 0.9 * 30 * 5
    assert sorted(r.vec_id for r in found if r.query_id == 100) == [101, 102, 103, 104, 105]


def test_outlines_hold_only_words_that_are_no_common_piece():
    outlines = byte_bpe.Outlines(lambda word: [word[:-1], word[-1]], ["well", " known", "."])
    assert np.frombuffer(outlines.of("well known. odd."), "<u4").tolist() == [0, 1, 2, byte_bpe.COMMON_PIECES, 2]
    assert set(outlines.words) == {" known.", " odd."}
