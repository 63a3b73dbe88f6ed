"""Repeatable sampling and splitting.

All randomness is a seeded hash of the seed and row keys, so the same seed
and input give the same rows on any partitioning, and no step needs the rows
in a particular order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import permuted, seeded_hash
from ..session import cut_lineage
from .broadcast import DEFAULT_MAX_ROWS
from .ranking import dense_row_index, rank_within_buckets

# A busy applicant's draws are made and ranked in blocks of this many, so that
# they span many tasks.
DRAW_BLOCK = 4096


def _quotas(positives: DataFrame, n_jobs: int, ratio: int) -> DataFrame:
    """Per user: p positives and quota k = min(ratio*p, N-p), users with k > 0 only."""
    return (positives.groupBy("u_id").agg(F.count(F.lit(1)).alias("p"))
            .withColumn("k", F.least(F.col("p") * ratio, F.lit(n_jobs) - F.col("p")))
            .filter(F.col("k") > 0))


def negative_sampling(positives: DataFrame, eligible: DataFrame, ratio: int = 3,
                      seed: int = 42) -> DataFrame:
    """Per user, min(ratio*p, N-p) distinct eligible postings the user did not apply to.

    ``positives``: distinct (u_id, board_idx) edges into ``eligible`` (board_idx).
    The numbered postings have a pseudorandom order of their own for each user.
    Its first p + k postings are distinct and at most p of them are positives,
    so they always hold k others; the sample is the first k of those. No
    users x postings product is ever formed.
    """
    jobs = dense_row_index(eligible.select("board_idx").distinct(), ["board_idx"], "j")
    n = jobs.count()
    if n == 0 or ratio <= 0:
        return positives.select("u_id", "board_idx").where("false")
    if n <= DEFAULT_MAX_ROWS:
        jobs = F.broadcast(jobs)
    pos = positives.select("u_id", "board_idx").join(jobs.select("board_idx"), "board_idx", "left_semi")
    need = F.col("p") + F.col("k")
    blocks = (_quotas(pos, n, ratio)
              .select("u_id", "k", need.alias("need"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((need - 1) / DRAW_BLOCK))).alias("block"))
              # Blocks are few bytes and much work: a fixed number of partitions keeps them from being put together again.
              .repartition(4 * positives.sparkSession.sparkContext.defaultParallelism, "u_id", "block"))
    first = F.col("block") * DRAW_BLOCK
    last = F.least(first + DRAW_BLOCK, F.col("need")) - 1
    draws = (blocks.select("u_id", "k", F.explode(F.sequence(first, last)).alias("i"))
             .withColumn("j", permuted("i", F.lit(n), seed, "u_id")).join(jobs, "j")
             .join(pos, ["u_id", "board_idx"], "left_anti"))
    # Ranking reads the draws twice; they are made once.
    ranked = rank_within_buckets(cut_lineage(draws.select("u_id", "k", "i", "board_idx")), "u_id", ["i"], F.floor(F.col("i") / DRAW_BLOCK), "_r")
    return ranked.filter(F.col("_r") < F.col("k")).select("u_id", "board_idx")


def labelled_pairs(positives: DataFrame, eligible: DataFrame, ratio: int = 3, seed: int = 42) -> DataFrame:
    """Applied edges (1) of the users negative sampling serves, plus their negatives (0)."""
    negatives = cut_lineage(negative_sampling(positives, eligible, ratio, seed))
    served = negatives.select("u_id").distinct()
    pos = (positives.join(eligible.select("board_idx"), "board_idx", "left_semi")
           .join(served, "u_id", "left_semi").select("u_id", "board_idx"))
    return (pos.withColumn("applied", F.lit(1))
            .unionByName(negatives.withColumn("applied", F.lit(0))))


def sample_rows(df: DataFrame, n: int, seed: int = 42, keys: list[str] | None = None) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by seeded hash (a top-n, not a sort)."""
    keys = keys or df.columns
    h = seeded_hash(seed, *keys)
    return df.distinct().orderBy(h, *keys).limit(int(n))


def _label_rank(df: DataFrame, label: str, seed: int, keys: list[str]) -> DataFrame:
    """Rank rows within each label by seeded hash, 0-based, with the label's size."""
    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    indexed = dense_row_index(hashed, [label, "_h", *keys], "_idx")
    stats = indexed.groupBy(label).agg(F.min("_idx").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return (indexed.join(F.broadcast(stats), label)
            .withColumn("_rank", F.col("_idx") - F.col("_start")).drop("_h", "_idx", "_start"))


def stratified_holdout(df: DataFrame, label: str = "applied", fraction: float = 0.2, seed: int = 42,
                       keys: list[str] | None = None) -> DataFrame:
    """Per label value with n rows, exactly ceil(fraction*n) rows get split 'valid', the rest 'train'."""
    keys = keys or ["u_id", "board_idx"]
    ranked = _label_rank(df, label, seed, keys)
    quota = F.ceil(F.col("_n") * F.lit(fraction) - F.lit(1e-9))
    return (ranked.withColumn("split", F.when(F.col("_rank") < quota, "valid").otherwise("train"))
            .drop("_rank", "_n"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "applied", seed: int = 42,
                     keys: list[str] | None = None) -> DataFrame:
    """Shuffled label-balanced folds 1..k: within a label, fold sizes differ by at most one."""
    keys = keys or ["u_id", "board_idx"]
    ranked = _label_rank(df, label, seed, keys)
    return ranked.withColumn("fold", (F.col("_rank") % k + 1).cast("int")).drop("_rank", "_n")


def group_folds(df: DataFrame, k: int = 5, group: str = "u_id", seed: int = 42) -> DataFrame:
    """Folds 1..k in which no group is split, of similar total size.

    Groups are ranked by size (largest first) and dealt in snake order
    1..k, k..1, ...; the largest fold then exceeds the smallest by at most
    the largest group.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_h", seeded_hash(seed, group))
    ranked = dense_row_index(sizes, [F.col("_size").desc(), "_h", group], "_idx")
    rnd = F.floor(F.col("_idx") / k)
    pos = F.col("_idx") % k
    fold = F.when(rnd % 2 == 0, pos + 1).otherwise(F.lit(k) - pos).cast("int")
    folds = ranked.select(group, fold.alias("fold"))
    return df.join(folds, group)


def class_weights(pairs: DataFrame, label: str = "applied") -> DataFrame:
    """Positive class weight: negatives / positives, or 1.0 with no positives."""
    c = pairs.agg(F.count_if(F.col(label) == 1).alias("positives"),
                  F.count_if(F.col(label) == 0).alias("negatives"))
    return c.select(F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                    F.when(F.col("positives") == 0, F.lit(1.0))
                    .otherwise(F.col("negatives") / F.col("positives")).alias("pos_weight"))


def ceil_fraction(n: int, fraction: float) -> int:
    return int(math.ceil(n * fraction - 1e-9))
