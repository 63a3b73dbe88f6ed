"""Mixing sources to target weights.

The words of each source form one stream in a pseudorandom document order,
cut into blocks of ``BLOCK_WORDS``. The mix is a row of output shards with a
fixed number of slots, each slot taking one block:

1. every shard draws how many slots each source gets from a multinomial;
2. a source's slots are numbered through, and draws beyond its target go to
   sources that came out short, so that the totals meet the targets;
3. slot numbers pass through a pseudorandom permutation of the source's
   blocks, a new one for each pass over the source;
4. blocks join the documents that hold them.

No block is taken more than ``MAX_PASSES`` times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import permuted
from ..session import cut_lineage
from .corpus import read_table, word_count, words_of

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 14
TASK_SLOTS = 1 << 21
MAX_PASSES = 3
WEIGHTS = (5, 2, 1)
SEED = 42
BUCKETS = 1 << 12


def targets_of(sizes: list[int], weights: list[float], most: int = MAX_PASSES) -> list[float]:
    """Split the sum of ``sizes`` by weight; a share stops at ``most`` times its size and the rest is split again."""
    targets = [0.0] * len(sizes)
    open_, left = {k for k, n in enumerate(sizes) if n > 0}, float(sum(sizes))
    while open_:
        share = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * share > most * sizes[k]}
        for k in full or open_:
            targets[k] = float(most * sizes[k]) if full else weights[k] * share
        if not full:
            break
        left -= sum(targets[k] for k in full)
        open_ -= full
    return targets


def streams(documents: DataFrame, key: str, source: str, *more: str) -> DataFrame:
    """(key, source, size, text_hash, start) of every document; start is its first word's place in the source's stream.

    Columns named in ``more`` are kept. Documents are ordered by hash buckets. Only sizes move, and one bucket of
    a source is sorted per task, so that a source with most rows spreads out.
    """
    rows = cut_lineage(documents.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"), *more).withColumn(
            "bucket", F.pmod(F.xxhash64(F.lit(SEED), "key", "text_hash"), F.lit(BUCKETS)).cast("int")))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    before = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), (
        F.sum("n").over(Window.partitionBy("source").orderBy("bucket")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("until", F.sum("size").over(inside))
            .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select("key", "source", "size", "text_hash", (F.col("before") + F.col("until") - F.col("size")).alias("start"), *more))


def plan_sources(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> list[dict]:
    """One entry per source, sorted by name with null last: size, target, blocks in its stream and blocks to take.

    The sources of a mix are a configured list, so the driver can hold it.
    """
    sizes = sorted(((r.source, r.n) for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                   key=lambda x: (x[0] is None, x[0] or ""))
    targets = targets_of([n for _, n in sizes], [weights[k % len(weights)] for k in range(len(sizes))])
    return [{"number": k, "source": s, "source_size": n, "target": t, "blocks": -(-n // BLOCK_WORDS),
             "quota": min(round(t * -(-n // BLOCK_WORDS) / n), MAX_PASSES * -(-n // BLOCK_WORDS)) if n else 0}
            for k, ((s, n), t) in enumerate(zip(sizes, targets))]


def drawn_blocks(spark: SparkSession, sources: list[dict], seed: int = SEED) -> DataFrame:
    """(number, pass, block, shard) of every slot of the mix; source ``number`` fills exactly its quota of slots."""
    quotas = np.array([s["quota"] for s in sources], np.int64)
    slots = int(quotas.sum())
    share = quotas / max(slots, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shard in batch["id"].to_pylist():
                size = min(SHARD_SLOTS, slots - shard * SHARD_SLOTS)
                counts = np.random.default_rng([seed, shard]).multinomial(size, share)
                rows += [(shard, k, int(n)) for k, n in enumerate(counts) if n]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64()))], ["shard", "number", "n"])

    draws = spark.range(-(-slots // SHARD_SLOTS)).mapInArrow(draw, "shard long, number int, n long")
    ordered = Window.partitionBy("number").orderBy("shard")
    runs = cut_lineage(draws.withColumn("first", F.sum("n").over(ordered) - F.col("n")))
    drawn = {r.number: r.n for r in runs.groupBy("number").agg(F.sum("n").alias("n")).collect()}
    over, short, lent, owed = [], [], 0, 0
    for k, quota in enumerate(quotas.tolist()):
        extra = drawn.get(k, 0) - quota
        over.append((k, quota, lent, int(sources[k]["blocks"])))
        if extra > 0:
            lent += extra
        elif extra < 0:
            short.append((owed, owed - extra, k, quota + extra))
            owed -= extra
    own = spark.createDataFrame(over, "number int, quota long, lent long, blocks long")
    # The stored runs are few and small, yet stand for all slots: deal them out before they unfold.
    tasks = max(spark.sparkContext.defaultParallelism, slots // TASK_SLOTS)
    taken = (runs.repartition(tasks, "shard", "number").withColumn("ordinal", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
             .join(F.broadcast(own), "number"))
    within = taken.where("ordinal < quota").select("number", "ordinal", "shard")
    beyond = taken.where("ordinal >= quota").withColumn("place", F.col("lent") + F.col("ordinal") - F.col("quota"))
    takers = spark.createDataFrame(short, "from long, to long, taker int, next long")
    given = (beyond.join(F.broadcast(takers), (F.col("place") >= F.col("from")) & (F.col("place") < F.col("to")))
             .select(F.col("taker").alias("number"), (F.col("next") + F.col("place") - F.col("from")).alias("ordinal"), "shard"))
    numbered = within.union(given).join(F.broadcast(own.select("number", "blocks")), "number").select(
        "number", "blocks", "shard", F.floor(F.col("ordinal") / F.col("blocks")).cast("int").alias("pass"),
        (F.col("ordinal") % F.col("blocks")).alias("index"))
    return numbered.select("number", "pass", permuted("index", "blocks", seed, "number", "pass").alias("block"), "shard")


def mixed_parts(rows: DataFrame, sources: list[dict], *more: str) -> DataFrame:
    """(key, text_hash, start, pass, from_word, to_word): the stretches of each document that the mix takes, with the columns in ``more``."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(s["number"], s["source"]) for s in sources], "number int, name string")
    held = (rows.where("size > 0").join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                      F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)))))
    first = F.col("block") * BLOCK_WORDS - F.col("start")
    return held.join(drawn_blocks(spark, sources), ["number", "block"]).select(
        "key", "text_hash", "start", "pass", F.greatest(first, F.lit(0)).alias("from_word"),
        F.least(first + BLOCK_WORDS, F.col("size")).alias("to_word"), *more)


def mix_report(documents: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Key, size, source_size, target and taken (words the mix takes, repeats counted) of every document.

    Null and blank texts have size 0 and give nothing. A null source is a
    source of its own.
    """
    rows = cut_lineage(streams(documents, key, source))
    sources = plan_sources(rows)
    taken = (mixed_parts(rows, sources).groupBy("key", "text_hash", "start")
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
             .toDF("k", "h", "at", "taken"))
    table = documents.sparkSession.createDataFrame(
        [(s["source"], int(s["source_size"]), float(s["target"])) for s in sources], "name string, source_size long, target double")
    return (rows.join(taken, F.col("key").eqNullSafe(F.col("k")) & F.col("text_hash").eqNullSafe(F.col("h"))
                      & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left")
            .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(documents: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed corpus with the columns of ``documents``: one row for each pass that takes words of a document.

    A pass that takes the whole document repeats its text as it is; one that
    takes a part gives those words, joined by single spaces. Repeated rows are
    documents of their own.
    """
    numbered = cut_lineage(documents.withColumn("_row", F.monotonically_increasing_id()))
    rows = cut_lineage(streams(numbered, key, source, "_row"))
    parts = (mixed_parts(rows, plan_sources(rows), "_row").groupBy("_row", "pass")
             .agg(F.array_sort(F.collect_list(F.struct("from_word", "to_word"))).alias("_parts")).drop("pass"))
    full = numbered.join(parts, "_row")
    n_taken = F.aggregate("_parts", F.lit(0).cast("long"), lambda a, x: a + x["to_word"] - x["from_word"])
    pieces = F.flatten(F.transform("_parts", lambda p: F.slice("_words", (p["from_word"] + 1).cast("int"),
                                                                (p["to_word"] - p["from_word"]).cast("int"))))
    text = F.when(n_taken == F.size("_words"), F.col("text")).otherwise(F.array_join(pieces, " "))
    changed = full.withColumn("_words", words_of(F.col("text"))).withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*[F.col(f"`{c}`") for c in documents.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with source weights 5, 2, 1 and so on takes."""
    return mix_report(read_table(spark, folder, "documents"))
