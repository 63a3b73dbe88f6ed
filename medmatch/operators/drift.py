"""How far the features of two sets of rows have moved apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_totals


def feature_drift(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Rows, means and the largest gap between the two distributions (ks), one row per feature.

    Equal values are counted first; running totals over the merged values then
    give both shares at every value, however many there are. Missing values
    count neither in the means nor in ks; a side without values has neither.
    """
    def long(df: DataFrame, side: int) -> DataFrame:
        return df.select(*[F.col(f).cast("double").alias(f) for f in features]).unpivot([], features, "feature", "value") \
            .withColumn("side", F.lit(side))

    def side(i: int):
        return F.count_if(F.col("side") == i)

    rows = long(train, 0).unionByName(long(test, 1))
    counts = rows.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(side(0).alias("train"), side(1).alias("test"))
    running = running_totals(counts, ["feature", "value"], ["train", "test"])
    first = running.groupBy("feature").agg(F.min(F.col("cum_train") - F.col("train")).alias("train0"), F.min(F.col("cum_test") - F.col("test")).alias("test0"),
                                           F.sum("train").alias("train_n"), F.sum("test").alias("test_n"))
    gap = F.abs((F.col("cum_train") - F.col("train0")) / F.col("train_n") - (F.col("cum_test") - F.col("test0")) / F.col("test_n"))
    both = (F.col("train_n") > 0) & (F.col("test_n") > 0)
    ks = running.join(F.broadcast(first), "feature").groupBy("feature").agg(F.max(F.when(both, gap)).alias("ks"))
    means = rows.groupBy("feature").agg(side(0).alias("train_pairs"), side(1).alias("test_pairs"),
                                        F.avg(F.when(F.col("side") == 0, F.col("value"))).alias("train_mean"),
                                        F.avg(F.when(F.col("side") == 1, F.col("value"))).alias("test_mean"))
    every = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none = F.lit(0).cast("bigint")
    return every.join(means, "feature", "left").join(ks, "feature", "left").select(
        "feature", F.coalesce("train_pairs", none).alias("train_pairs"), F.coalesce("test_pairs", none).alias("test_pairs"),
        "train_mean", "test_mean", "ks")
