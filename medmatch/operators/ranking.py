"""Global ranks and running totals without a single-task window.

A window with no partition key, or one keyed by a two-valued label, runs in
one or two tasks. Instead rows are range-partitioned on the sort key, each
partition is ranked locally, and a small table of per-partition totals
(one row per partition) gives each partition its starting offset.

The locally ranked rows are written once to the shared folder and both the
offsets and the final rows are read from that copy. Two separate range
exchanges would each sample their own bounds (the sample seed follows the
RDD id), so partition numbers from one would not match the other; the
stored copy fixes the assignment and also survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _local_ranks(df: DataFrame, sort: list, partitions: int | None,
                 value_cols: list[str]) -> DataFrame:
    """Range-partition on ``sort``, then number rows and sum values per partition; stored."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = df.repartitionByRange(n, *sort).withColumn("_bucket", F.spark_partition_id())
    within = Window.partitionBy("_bucket").orderBy(*sort)
    ranked = ranked.withColumn("_loc_idx", F.row_number().over(within) - 1)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        ranked = ranked.withColumn(f"_loc_{v}", F.sum(v).over(running))
    return cut_lineage(ranked)


def _with_offsets(ranked: DataFrame, value_cols: list[str]) -> DataFrame:
    """Join each row with the totals of all earlier partitions (one row per partition)."""
    aggs = [F.sum(v).alias(f"_tot_{v}") for v in value_cols] + [F.count(F.lit(1)).alias("_tot_n")]
    totals = ranked.groupBy("_bucket").agg(*aggs)
    wb = Window.orderBy("_bucket")
    offsets = totals.select("_bucket", *[
        (F.sum(f"_tot_{v}").over(wb) - F.col(f"_tot_{v}")).alias(f"_off_{v}") for v in value_cols],
        (F.sum("_tot_n").over(wb) - F.col("_tot_n")).alias("_off_n"))
    return ranked.join(F.broadcast(offsets), "_bucket")


def _drop_work(df: DataFrame) -> DataFrame:
    work = [c for c in df.columns if c.startswith("_loc_") or c.startswith("_off_")] + ["_bucket"]
    return df.drop(*work)


def dense_row_index(df: DataFrame, order_cols: list, index_col: str = "index",
                    partitions: int | None = None) -> DataFrame:
    """Add a gapless 0-based ``index`` in the order of ``order_cols``.

    Ties must not occur (order on a key); the result does not depend on the
    input partitioning.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    out = _with_offsets(_local_ranks(df, cols, partitions, []), [])
    return _drop_work(out.withColumn(index_col, (F.col("_off_n") + F.col("_loc_idx")).cast("bigint")))


def rank_within(df: DataFrame, group: str, order_cols: list, rank_col: str = "_rank") -> DataFrame:
    """0-based rank of each row within its ``group`` in ``order_cols`` order.

    Unlike a window partitioned by the group, a large group is never sorted
    in one task: rows are numbered globally in (group, order) order across
    range partitions, and each group's first number (a partial aggregate)
    is subtracted. ``group`` plus ``order_cols`` must be unique.
    """
    cols = [F.col(group)] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    indexed = dense_row_index(df, cols, "_gidx")
    starts = indexed.groupBy(group).agg(F.min("_gidx").alias("_start"))
    return (indexed.join(starts, group)
            .withColumn(rank_col, F.col("_gidx") - F.col("_start")).drop("_gidx", "_start"))


def rank_within_buckets(df: DataFrame, group: str, order_cols: list, bucket, rank_col: str = "_rank") -> DataFrame:
    """0-based rank within ``group`` in ``order_cols`` order, for an order with a monotone bucket.

    ``bucket`` is a column expression that never decreases along the order
    (e.g. a draw number divided by a block size, or the top bits of a hash),
    so that (group, bucket) blocks have bounded size. Rows are numbered
    within their block by a window over (group, bucket); per-block counts,
    one row per block, give each block its offset. A large group thus spans
    many tasks, and there is no range sampling or stored copy.
    (group, order_cols) must be unique.
    """
    sort = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keyed = df.withColumn("_blk", bucket)
    local = keyed.withColumn("_loc", F.row_number().over(Window.partitionBy(group, "_blk").orderBy(*sort)) - 1)
    counts = keyed.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group, "_blk", (F.sum("_n").over(Window.partitionBy(group).orderBy("_blk"))
                                            - F.col("_n")).alias("_off"))
    return (local.join(offsets, [group, "_blk"])
            .withColumn(rank_col, F.col("_off") + F.col("_loc")).drop("_blk", "_loc", "_off"))


def running_totals(df: DataFrame, order_cols: list, value_cols: list[str],
                   descending: bool = False, partitions: int | None = None,
                   index_col: str | None = None) -> DataFrame:
    """Cumulative sums of ``value_cols`` (named ``cum_<col>``) in key order.

    Row keys must be unique. With ``index_col`` a 0-based position is added too.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    sort = [c.desc() if descending else c.asc() for c in cols]
    out = _with_offsets(_local_ranks(df, sort, partitions, value_cols), value_cols)
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.coalesce(F.col(f"_off_{v}"), F.lit(0)) + F.col(f"_loc_{v}"))
    if index_col:
        out = out.withColumn(index_col, (F.col("_off_n") + F.col("_loc_idx")).cast("bigint"))
    return _drop_work(out)
