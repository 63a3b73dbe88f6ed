"""SimHash near-duplicates, found by a generalised pigeonhole search.

A fingerprint has 64 bits; two documents are near-duplicates when their
fingerprints differ in ``max_distance`` bits or fewer. The bits are dealt
into partitions, correlated bits together, and each partition i gets a
threshold t_i. If the thresholds add up to max_distance - partitions + 1,
two near-duplicates must agree within t_i bits in some partition. Which
thresholds are cheapest is chosen by dynamic programming over the estimated
number of probes and candidates. Fingerprints are then indexed by partition
value, probed with every value within the threshold, and candidates verified
on all bits.

Partition values that very many fingerprints share would give pairs by the
square of their number. Fingerprints under such values are linked through
their surroundings instead: each is filed under every fingerprint within half
the distance, and those that meet in a file are linked to its smallest
member. This finds the same links with a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import cut_lineage
from .components import connected_components
from .corpus import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BUSY = 64  # fingerprints under one partition value beyond which pairs cost more than surroundings
CHUNK = 1 << 14


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it. Only A-Z
    are lower-cased; words are split at ASCII white space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    width = min(shingle_words, len(words))
    stops = (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(stops), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + CHUNK], stops[k:k + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], prints], ["key", "fingerprint"])

    rows = documents.select(F.col(f"`{key}`").cast("long").alias("key"), "text")
    return rows.mapInArrow(run, "key long, fingerprint long")


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Row count, and for every two bits how often they are equal less how often they differ, over all fingerprints.

    The last row and column stand for a bit that is always set; they tell how often each bit is set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS + 1, BITS + 1)), 0
        for batch in batches:
            raw = np.ascontiguousarray(batch["fingerprint"].to_numpy(zero_copy_only=False)).view(np.uint8)
            signs = np.unpackbits(raw.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32) * 2 - 1
            signs = np.column_stack((signs, np.ones(len(signs), np.float32)))
            both += signs.T @ signs
            n += len(signs)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([both.ravel().tolist()])], ["n", "both"])

    total = prints.select("fingerprint").mapInArrow(run, "n long, both array<double>")
    parts = total.select("n", F.posexplode("both")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("s")).collect()
    matrix = np.zeros((BITS + 1) ** 2)
    for part in parts:
        matrix[part.pos] = part.s
    return (parts[0].n if parts else 0), matrix.reshape(BITS + 1, BITS + 1)


def group_bits(agreement: np.ndarray, partitions: int) -> list[list[int]]:
    """Deal the bits into equal partitions, each grown from a free bit by the bits most correlated with it."""
    free, strength, groups = set(range(BITS)), np.abs(agreement[:BITS, :BITS]), []
    for k in range(partitions):
        size = (BITS - sum(map(len, groups))) // (partitions - k)
        group = [min(free)]
        free.discard(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda b: strength[b, group].sum())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def within(bits: int, distance: int) -> int:
    """How many values lie within ``distance`` bits of a value."""
    return sum(comb(bits, k) for k in range(distance + 1))


def expected_pairs(rows: int, agreement: np.ndarray, bits: list[int], max_distance: int) -> np.ndarray:
    """How many pairs of fingerprints are likely to differ in at most 0, 1 .. ``max_distance`` of the given bits.

    The chance that two fingerprints agree in a bit follows from how often it is set.
    """
    spread = np.array([1.0])
    for lean in agreement[-1, bits] / max(rows, 1):
        spread = np.convolve(spread, [(1 + lean ** 2) / 2, (1 - lean ** 2) / 2])
    return rows * (rows - 1) / 2 * spread.cumsum()[:max_distance + 1]


def allocate(rows: int, agreement: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """The cheapest partitions and thresholds, as (bits, threshold); partitions without a probe are left out.

    A threshold costs one row per probed value and one per expected candidate.
    """
    best: tuple[float, list] = (float("inf"), [])
    for partitions in range(1, max_distance + 2):
        groups = group_bits(agreement, partitions)
        costs = []
        for group in groups:
            likely = expected_pairs(rows, agreement, group, max_distance)
            costs.append([0.0] + [rows * within(len(group), t) + likely[t] for t in range(max_distance + 1)])
        plans = {0: (0.0, [])}  # by thresholds spent so far, each threshold plus one
        for k, cost in enumerate(costs):
            plans = {spent: min(((old + cost[spent - before], [*chosen, spent - before - 1])
                                 for before, (old, chosen) in plans.items() if 0 <= spent - before < len(cost)),
                                key=lambda x: x[0])
                     for spent in range(max_distance + 2)}
        total, chosen = plans[max_distance + 1]
        if total < best[0]:
            best = (total, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def flips(bits: list[int], distance: int) -> list[int]:
    """Signed masks that change up to ``distance`` of the given bits."""
    return [signed(sum(1 << b for b in c)) for d in range(distance + 1) for c in combinations(bits, d)]


def masks_column(masks: list[int]) -> Column:
    return F.array(*[F.lit(m).cast("long") for m in masks])


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` holds distinct fingerprints. Every returned link is one such
    pair, or joins two fingerprints that both lie near a third.
    """
    rows, agreement = bit_agreement(prints)
    filed = []
    for k, (bits, threshold) in enumerate(allocate(rows, agreement, max_distance)):
        mask = signed(sum(1 << b for b in bits))
        probes = masks_column(flips(bits, threshold))
        filed.append(prints.select("fingerprint", F.posexplode(probes).alias("probe", "flip"))
                     .select("fingerprint", F.lit(k).alias("part"), (F.col("probe") == 0).alias("own"),
                             (F.col("fingerprint").bitwiseXOR(F.col("flip"))).bitwiseAND(F.lit(mask)).alias("value")))
    files = cut_lineage(reduce(DataFrame.union, filed))
    sizes = (files.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("own").alias("owners"))
             .where("n > 1 and owners > 0"))
    shared = cut_lineage(files.join(sizes, ["part", "value"]))
    few = shared.where(F.col("n") <= BUSY)
    pairs = (few.select("part", "value", F.col("fingerprint").alias("a")).alias("p")
             .join(few.where("own").select("part", "value", F.col("fingerprint").alias("b")).alias("o"), ["part", "value"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    crowded = shared.where(F.col("n") > BUSY).select("fingerprint").distinct()
    return pairs.union(surrounding_links(crowded, max_distance)).distinct()


def surrounding_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """The same links without pairs: fingerprints are filed under all values within half the distance.

    For an odd distance one of the two may be a bit further away, so files
    also hold those, linked to a member that is near.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks = flips(list(range(BITS)), far)
    filed = prints.select("fingerprint", F.posexplode(masks_column(masks)).alias("probe", "flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"),
        (F.col("probe") < within(BITS, near)).alias("near"))
    centres = (filed.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("centre"),
                                          F.count(F.lit(1)).alias("n")).where("n > 1 and centre is not null"))
    return (filed.join(centres, "value").where("fingerprint != centre")
            .select(F.least("fingerprint", "centre").alias("a"), F.greatest("fingerprint", "centre").alias("b")).distinct())


def with_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component`` to rows with distinct ``fingerprint``: the same number for all near-duplicates of each other."""
    linked = connected_components(near_links(prints.select("fingerprint"), max_distance))
    return (prints.join(linked, prints["fingerprint"] == linked["node"], "left")
            .select(*[prints[c] for c in prints.columns], F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) of every document; component_id is the smallest key reachable.

    Copies share a fingerprint and are one node of the search, however many
    there are. Null and blank texts have fingerprint 0 and are linked like
    any other. Repeated rows come back repeated.
    """
    prints = cut_lineage(fingerprints(documents, key, shingle_words))
    together = with_groups(cut_lineage(prints.groupBy("fingerprint").agg(F.min("key").alias("first"))), max_distance)
    smallest = together.groupBy("component").agg(F.min("first").alias("component_id"))
    named = together.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def first_of_each_group(documents: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                        max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of every group of near-duplicates, with all its columns: the first by key, nulls last, and text.

    Groups follow from the texts alone, so rows that share a key or have none
    stay as long as their texts differ.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, "_fingerprint"])

    def first(rows: DataFrame, group: str) -> DataFrame:
        order = Window.partitionBy(group).orderBy(F.col(f"`{key}`").asc_nulls_last(), "text")
        return rows.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")

    # Each task drops most copies before rows move, and no fingerprint is left with more than one row.
    marked = documents.mapInArrow(run, StructType([*documents.schema.fields, StructField("_fingerprint", LongType())]))
    held = cut_lineage(first(marked, "_fingerprint"))
    groups = with_groups(held.select(F.col("_fingerprint").alias("fingerprint")), max_distance).toDF("_fingerprint", "_group")
    return first(held.join(groups, "_fingerprint"), "_group").select(*[F.col(f"`{c}`") for c in documents.columns])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate class of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
