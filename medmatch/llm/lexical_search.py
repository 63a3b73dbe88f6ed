"""Ranked search by words, turned round: the texts stream past an index of the items that look for them.

The items' terms form an inverted index that every task holds. A task counts
the terms of each text that comes by, adds their weights to the items that ask
for them and keeps a short heap for each item. The heaps are merged at the end,
so no text moves and no index of the corpus is built.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import read_table

# Most (item, term) pairs in one index, some 100 bytes each in a task; more items are searched in further passes.
INDEX_ENTRIES = 1_000_000
# Letters of ASCII in lower case, digits and all bytes above ASCII as they are, a space for everything else.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII, only A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term), once each; rows that repeat an id add their terms to it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(key, term) for key, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()) for term in set(terms_of(text))]
            keys, terms = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["item_id"].type), pa.array(terms, pa.binary())], ["item_id", "term"])

    key = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(split, f"item_id {key}, term binary").distinct())


@dataclass
class Index:
    """For each term, the numbers of the items that ask for it; with the corpus' counts, its weight too."""

    number: dict[bytes, int]
    items: list[np.ndarray]
    weights: list[int]
    documents: int = 0
    terms: int = 0


def build_index(pairs: list[tuple[int, bytes]]) -> Index:
    asked: dict[bytes, list[int]] = {}
    for item, term in pairs:
        asked.setdefault(term, []).append(item)
    return Index({t: i for i, t in enumerate(asked)}, [np.array(sorted(x)) for x in asked.values()], [0] * len(asked))


def weigh(index: Index, texts: DataFrame) -> Index:
    """Count the texts that hold each term of the index, all texts with a term, and all their terms."""
    shared = texts.sparkSession.sparkContext.broadcast(index.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        holding: Counter = Counter()
        documents = total = 0
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                documents += bool(terms)
                total += len(terms)
                holding.update(number.keys() & set(terms))
        found = [(number[t], n) for t, n in holding.items()] + [(-1, documents), (-2, total)]
        terms, counts = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    counts = dict(texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.items))]
    return Index(index.number, index.items, weights, n, counts.get(-2, 0))


def search(index: Index, texts: DataFrame, size: int, k: int) -> DataFrame:
    """(item, doc_id, score): for each part of ``texts``, the best ``k`` of each of ``size`` items."""
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps: list[list] = [[] for _ in range(size)]
        least = np.ones(size, np.int64)  # a score that is still of use to the item
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                terms = terms_of(text.as_py())
                held = Counter(filter(index.number.__contains__, terms))
                if not held:
                    continue
                length = 10 + 90 * len(terms) * index.documents // index.terms
                scores = np.zeros(size, np.int64)
                for term, times in held.items():
                    at = index.number[term]
                    scores[index.items[at]] += index.weights[at] * (1_000_000_000 * times // (1000 * times + 8 * length))
                entry = (key is not None, -(key or 0))  # of equal scores the smaller id is better, a null id worst
                for item in np.nonzero(scores >= least)[0]:
                    heap = heaps[item]
                    if len(heap) < k:
                        heapq.heappush(heap, (int(scores[item]), *entry))
                    else:
                        heapq.heappushpop(heap, (int(scores[item]), *entry))
                    if len(heap) == k:
                        least[item] = heap[0][0]
        found = [(item, -key if known else None, score) for item, heap in enumerate(heaps) for score, known, key in heap]
        columns = list(zip(*found)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(stream, "item long, doc_id long, score long")


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


def best_documents(items: DataFrame, documents: DataFrame, k: int = 10, entries: int = INDEX_ENTRIES) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank from 1, doc_id and score.

    ``items`` has item_id and text, ``documents`` a whole-number doc_id and
    text; other columns are ignored. Null texts have no terms. Equal scores go
    to the smaller doc_id, null last, and repeated rows count each time. Items that share no
    term with a document have no rows, and an empty table on either side gives none.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = cut_lineage(item_terms(items))
    parts = 1 + asked.count() // entries
    found = None
    for part in range(parts):
        pairs = asked.where(_part("item_id", parts) == part).collect()
        keys = sorted({p.item_id for p in pairs}, key=lambda key: (key is None, key))
        number = {key: i for i, key in enumerate(keys)}
        index = weigh(build_index([(number[p.item_id], bytes(p.term)) for p in pairs]), texts)
        names = spark.createDataFrame(list(enumerate(keys)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = search(index, texts, len(keys), k).join(F.broadcast(names), "item")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks all ``documents`` of a folder for each of its ``benchmark`` items."""
    return best_documents(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))
