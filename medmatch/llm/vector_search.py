"""Approximate nearest neighbours by cosine, on a pruned directed graph per shard.

Distinct vectors are dealt into shards of bounded size. In each shard a graph
is built: every vector searches greedily for its neighbourhood, and robust
pruning keeps a neighbour only if no kept one is closer to it by the factor
``RELAX``, which leaves near and far edges in all directions. A query walks
every shard's graph with a beam of the best vectors seen; the shards' answers
are merged by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .corpus import read_table

NEIGHBOURS = 5
SHARD_ROWS = 8192
QUERY_ROWS = 16384
DEGREE = 24
BEAM = 64
RELAX = 1.2
BATCH = 256


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int,
                entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best ``beam`` nodes (by distance, nearest first) of each query, with their squared distances.

    All queries walk the graph together, each expanding its nearest node that
    is not expanded yet. ``edges`` holds -1 where a node has fewer edges.
    Places that stay empty hold node -1 at an infinite distance.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[:, entries] = True
    nodes = np.full((len(queries), max(beam, len(entries))), -1)
    nodes[:, :len(entries)] = entries
    far = np.full(nodes.shape, np.inf, np.float32)
    far[:, :len(entries)] = 2 - 2 * queries @ vectors[entries].T
    order = np.argsort(far, axis=1, kind="stable")[:, :beam]
    nodes, far = nodes[rows, order], far[rows, order]
    done = nodes < 0
    while not done.all():
        at = np.argmin(np.where(done, np.inf, far), axis=1)
        live = ~done.all(axis=1)
        done[rows[:, 0], at] = True
        found = np.where(live[:, None], edges[nodes[rows[:, 0], at]], -1)
        found = np.where(seen[rows, found], -1, found)
        seen[rows, found] = True
        apart = np.where(found < 0, np.inf, 2 - 2 * np.einsum("qd,qkd->qk", queries, vectors[found])).astype(np.float32)
        nodes, far = np.hstack((nodes, found)), np.hstack((far, apart))
        done = np.hstack((done, found < 0))
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        nodes, far, done = nodes[rows, order], far[rows, order], done[rows, order]
    return np.where(np.isfinite(far), nodes, -1), far


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, relax: float, degree: int) -> np.ndarray:
    """Edges of each point: the nearest candidate again and again, dropping those it makes superfluous."""
    candidates = np.sort(candidates, axis=1)
    repeated = np.zeros(candidates.shape, bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    own = vectors[candidates]
    far = 2 - 2 * np.einsum("pd,pkd->pk", vectors[points], own)
    far[(candidates < 0) | repeated | (candidates == points[:, None])] = np.inf
    edges = np.full((len(points), degree), -1)
    rows = np.arange(len(points))
    for k in range(degree):
        best = far.argmin(axis=1)
        live = np.isfinite(far[rows, best])
        if not live.any():
            break
        edges[live, k] = candidates[rows, best][live]
        between = 2 - 2 * np.einsum("pd,pkd->pk", own[rows, best], own)
        far[(relax * between <= far) & live[:, None]] = np.inf
        far[rows, best] = np.inf
    return edges


def entry_points(vectors: np.ndarray, count: int = BEAM) -> np.ndarray:
    """The vector nearest to the mean, and others spread evenly over the shard; all of a small shard."""
    spread = np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)
    return np.unique(np.append(spread, (vectors @ vectors.mean(axis=0)).argmax()))


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, seed: int = 42) -> np.ndarray:
    """Edges (n x degree, -1 where there are fewer) over unit vectors, in two passes from a random graph."""
    n = len(vectors)
    rng = np.random.default_rng(seed)
    edges = rng.integers(0, n, (n, degree))
    entries = entry_points(vectors, degree)
    for factor in (1.0, relax):
        order = rng.permutation(n)
        for start in range(0, n, BATCH):
            points = order[start:start + BATCH]
            found, _ = beam_search(vectors, edges, vectors[points], beam, entries)
            edges[points] = robust_prune(vectors, points, np.hstack((found, edges[points])), factor, degree)
            back = {}
            for point, ends in zip(points.tolist(), edges[points].tolist()):
                for end in ends:
                    if end >= 0:
                        back.setdefault(end, []).append(point)
            ends = np.fromiter(back, int, len(back))
            wide = np.full((len(ends), max(map(len, back.values()), default=0)), -1)
            for k, more in enumerate(back.values()):
                wide[k, :len(more)] = more
            edges[ends] = robust_prune(vectors, ends, np.hstack((edges[ends], wide)), factor, degree)
    return edges


def unit(rows: list[list[float]]) -> np.ndarray:
    values = np.array(rows, np.float64)
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)


def build_index(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Index table (dim, shard, place, vector, ids, edges) of all rows of ``vectors`` (id, vector).

    Equal vectors are one node, which keeps the smallest ids that an answer
    can need: ``neighbours`` and one more, as a query does not find itself.
    """
    by_id = Window.partitionBy("vector").orderBy("id")
    nodes = cut_lineage(vectors.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= neighbours + 1)
                        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-nodes.count() // SHARD_ROWS))
    dealt = nodes.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                         "vector", "ids")

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first", "ascending")]).drop_columns("first")
        edges = build_graph(unit(table["vector"].to_pylist()))
        return table.append_column("place", pa.array(np.arange(len(edges), dtype=np.int32))).append_column(
            "edges", pa.array(edges.tolist(), pa.list_(pa.int32())))

    return cut_lineage(dealt.withColumn("first", F.element_at("ids", 1)).groupBy("dim", "shard").applyInArrow(
        build, "dim int, shard int, vector array<double>, ids array<long>, place int, edges array<int>"))


def search(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for each query (id, vector), itself left out.

    Every block of queries meets every shard of its dimension once.
    """
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    shards = F.broadcast(index.select(F.col("dim").alias("size"), F.col("shard").alias("number")).distinct())
    asked = (queries.join(shards, F.size("vector") == F.col("size"))
             .select("id", "vector", F.col("size").alias("dim"), F.col("number").alias("shard"),
                     F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")))
    shelves = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def walk(nodes: pa.Table, wanted: pa.Table) -> pa.Table:
        answers: list[tuple] = []
        if len(nodes) and len(wanted):
            nodes = nodes.sort_by([("place", "ascending")])
            raw, ids = np.array(nodes["vector"].to_pylist(), np.float64), nodes["ids"].to_pylist()
            norms = np.linalg.norm(raw, axis=1)
            vectors = (raw / norms[:, None]).astype(np.float32)
            edges, entries = np.array(nodes["edges"].to_pylist()), entry_points(vectors)
            asked_ids, asked_raw = wanted["id"].to_pylist(), np.array(wanted["vector"].to_pylist(), np.float64)
            for start in range(0, len(asked_ids), BATCH):
                part = asked_raw[start:start + BATCH]
                found, _ = beam_search(vectors, edges, unit(part), beam, entries)
                for query, own, row in zip(asked_ids[start:], part, found):
                    row = row[row >= 0]
                    scores = (raw[row] * own).sum(axis=1) / (norms[row] * np.linalg.norm(own))
                    best = sorted((-score, other) for score, node in zip(scores.tolist(), row.tolist())
                                  for other in ids[node] if other != query)[:neighbours]
                    answers += [(query, other, -score) for score, other in best]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*answers) if answers else [[]] * 3,
                                                        (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = (shelves.groupBy("dim", "shard", "block").cogroup(asked.groupBy("dim", "shard", "block"))
             .applyInArrow(walk, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def searchable(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) of the rows whose vector is neither null, empty nor zero and has only finite components."""
    values = F.col(f"`{vector}`").cast("array<double>")
    return (embeddings.select(F.col(f"`{key}`").cast("long").alias("id"), values.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
            .where(F.exists("vector", lambda x: x != 0)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = searchable(read_table(spark, folder, "embeddings"))
    return search(build_index(vectors), vectors.where(F.pmod("id", F.lit(50)) == 0)
                  .groupBy("id").agg(F.min("vector").alias("vector")))
