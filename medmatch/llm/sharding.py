"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes hash onto a ring of ``CELLS`` cells. A key belongs to
the shard of the first virtual node at or after its cell. No shard takes more
rows than its capacity: rows beyond it continue clockwise to the next shard
with room. With no slack the capacities add up to the row count, so that
shard sizes differ by one row at most; with slack fewer rows leave their own
shard and fewer move when a shard is added.

Only the row count per cell decides who overflows. These counts, one row per
cell whatever the input size, are laid out on the ring once; the rows
themselves are ranked within their cell and look up their shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_table

CELLS = 1 << 16
VIRTUAL_NODES = 128
SHARDS = 40


def ring_cell(*key: Column) -> Column:
    """The ring cell of a key; null keys share one cell."""
    return F.shiftrightunsigned(F.xxhash64(*key), 48).cast("int")


def virtual_nodes(spark: SparkSession, shards: int, nodes_per_shard: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order. A shard's nodes do not depend on the shard count."""
    nodes = spark.range(shards * nodes_per_shard).select(
        (F.col("id") % nodes_per_shard).alias("node"), F.floor(F.col("id") / nodes_per_shard).cast("int").alias("shard"))
    placed = nodes.select(ring_cell(F.lit("node"), "shard", "node").alias("cell"), "shard")
    return sorted((r.cell, r.shard) for r in placed.collect())


def lay_out(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int,
            slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows (cell, first rank, end rank, shard, first slot) that respect every capacity.

    First every shard takes its own cells in ring order up to its capacity,
    then what is left over walks clockwise to shards with room.
    """
    total = sum(counts.values())
    if slack > 0:
        room = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs, waiting = [], []

    def take(cell: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n > 0:
            runs.append((cell, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + max(n, 0)

    for cell in sorted(counts):
        at = bisect_left(nodes, (cell, -1)) % len(nodes)
        left = take(cell, 0, counts[cell], nodes[at][1])
        if left < counts[cell]:
            waiting.append((cell, left, at))
    for cell, left, at in waiting:
        while left < counts[cell]:
            at = (at + 1) % len(nodes)
            left = take(cell, left, counts[cell], nodes[at][1])
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in a shard) to every row.

    ``rows`` should hold the key and small columns only: every column is
    shuffled. Equal rows are folded into one with a count before they move,
    so a row repeated very often does not load one task. Null keys form one
    key; an empty table gives an empty table.
    """
    spark = rows.sparkSession
    columns = rows.columns
    folded = (rows.select(*[F.col(f"`{c}`").alias(f"v{i}") for i, c in enumerate(columns)],
                          ring_cell(F.col(f"`{key}`")).alias("cell"))
              .groupBy("cell", *[f"v{i}" for i in range(len(columns))]).agg(F.count(F.lit(1)).alias("copies")))
    counts = {r.cell: r.n for r in
              rows.groupBy(ring_cell(F.col(f"`{key}`")).alias("cell")).agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = spark.createDataFrame(lay_out(counts, virtual_nodes(spark, shards), shards, slack),
                                 "cell int, start long, stop long, shard int, slot long")
    order = Window.partitionBy("cell").orderBy(*[f"v{i}" for i in range(len(columns))])
    ranked = (folded.withColumn("until", F.sum("copies").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("rank", F.explode(F.sequence(F.col("until") - F.col("copies"), F.col("until") - 1))))
    own = ranked.alias("r").join(
        F.broadcast(runs).alias("p"),
        (F.col("r.cell") == F.col("p.cell")) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("stop")))
    return own.select(*[F.col(f"v{i}").alias(c) for i, c in enumerate(columns)], "shard",
                      (F.col("slot") + F.col("rank") - F.col("start")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
