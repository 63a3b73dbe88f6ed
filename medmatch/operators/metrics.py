"""Evaluation of a scored, labelled table (columns ``label`` 0/1 and ``score``).

Rows are first reduced to counts per distinct score (a partial aggregation),
and curves use running totals over those counts, ranked by range
partitioning rather than one global window. A prediction is positive when
score >= threshold; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import running_totals

EPS = 2.0 ** -52           # log-loss clipping, machine epsilon of a double
REPORT_THRESHOLDS = [0.5, 0.6, 0.7, 0.8, 0.9]


def f1_grid() -> list[float]:
    """99 thresholds from 0.01 to 0.99 in equal double steps, the last exactly 0.99."""
    step = (0.99 - 0.01) / 98
    return [0.01 + i * step for i in range(98)] + [0.99]


def _div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def score_counts(scored: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                       F.count_if(F.col("label") == 0).alias("neg"))


def _cumulative(scored: DataFrame) -> DataFrame:
    """Per distinct score, descending: pos, neg, cumulative tp and fp, and a 0-based index."""
    counts = score_counts(scored)
    return running_totals(counts, ["score"], ["pos", "neg"], descending=True, index_col="i") \
        .withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def binary_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row: roc_auc (ties count half, null with one class), pr_auc (average
    precision), logloss, and accuracy and f1 at ``threshold``."""
    cum = _cumulative(scored)
    area = cum.agg(
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2)).alias("_u"),
        F.sum(F.col("pos") * _div(F.col("tp"), F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    pred = F.col("score") >= threshold
    rows = scored.agg(
        F.avg(loss).alias("logloss"),
        F.count_if(pred & (F.col("label") == 1)).alias("_tp"),
        F.count_if(pred & (F.col("label") == 0)).alias("_fp"),
        F.count_if(~pred & (F.col("label") == 1)).alias("_fn"),
        F.count(F.lit(1)).alias("_rows"))
    one = area.withColumn("_k", F.lit(1)).join(F.broadcast(rows.withColumn("_k", F.lit(1))), "_k")
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    return one.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / F.col("_p") / F.col("_n"))
        .alias("roc_auc"),
        _div(F.col("_ap"), F.col("_p")).alias("pr_auc"),
        F.col("logloss"),
        _div(F.col("_rows") - fp - fn, F.col("_rows")).alias("accuracy"),
        _div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def metrics_by(counts: DataFrame, keys: list[str], threshold: float = 0.5) -> DataFrame:
    """The figures of ``binary_metrics`` for each of many models, from counts: keys, score, pos and neg.

    A model's distinct scores are ranked in one task, so they must be as few as the cells a model is fitted on.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("score"))
    merged = counts.groupBy(*keys, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = merged.withColumn("tp", F.sum("pos").over(order)).withColumn("fp", F.sum("neg").over(order))
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    hit = F.col("score") >= threshold
    sums = ranked.groupBy(*keys).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2)).alias("_u"),
        F.sum(F.col("pos") * _div(F.col("tp"), F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum(-(F.col("pos") * F.log(p) + F.col("neg") * F.log(1 - p))).alias("_loss"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("_tp"), F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("_fp"))
    rows, tp, fp = F.col("_p") + F.col("_n"), F.col("_tp"), F.col("_fp")
    return sums.select(
        *keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / F.col("_p") / F.col("_n")).alias("roc_auc"),
        _div(F.col("_ap"), F.col("_p")).alias("pr_auc"), _div(F.col("_loss"), rows).alias("logloss"),
        _div(F.col("_n") - fp + tp, rows).alias("accuracy"), _div(2 * tp, tp + fp + F.col("_p")).alias("f1"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """(fpr, tpr) per distinct score, descending, after a first point (0, 0) with null threshold.

    An inner point goes when the steps to and from it are equal, as the line
    through its neighbours then shows it. Without rows of a class its rate is null.
    """
    cum = _cumulative(scored)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    following = cum.select((F.col("i") - 1).alias("i"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    same_step = (F.col("i") > 0) & (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    points = (cum.join(following, "i", "left").filter(~F.coalesce(same_step, F.lit(False)))
              .select(F.col("score").alias("threshold"), "fp", "tp"))
    origin = cum.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                              F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"))
    every = origin.unionByName(points).withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k")

    def rate(part: str, whole: str):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return every.select("threshold", rate("fp", "N").alias("fpr"), rate("tp", "P").alias("tpr")).orderBy("fpr", "tpr")


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall of rows with score >= t, for each distinct t from the
    largest score reaching full recall upward, then a final (null, 1, 0) row."""
    cum = _cumulative(scored)
    totals = cum.agg(F.sum("pos").alias("P"))
    j = cum.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k")
    full = j.filter(F.col("tp") == F.col("P")).agg(F.min("i").alias("_i0"))
    j = j.join(F.broadcast(full.withColumn("_k", F.lit(1))), "_k").filter(F.col("i") <= F.col("_i0"))
    pts = j.select(F.col("score").alias("threshold"),
                   _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                   _div(F.col("tp"), F.col("P")).alias("recall"))
    end = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                              F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def _confusion_at(scored: DataFrame, thresholds: list[float]) -> DataFrame:
    """tn, fp, fn, tp per threshold.

    Distinct scores are binned by how many thresholds lie at or below them
    (a row is predicted positive at every such threshold), so the work after
    the first aggregation is over at most (thresholds + 1) bins.
    """
    spark = scored.sparkSession
    grid = sorted(float(t) for t in thresholds)
    marks = F.array(*[F.lit(t) for t in grid])
    counts = score_counts(scored)
    bins = (counts.withColumn("b", F.size(F.filter(marks, lambda t: t <= F.col("score"))))
            .groupBy("b").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    totals = bins.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                      F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    above = (bins.filter(F.col("b") > 0).select(F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("k"), "pos", "neg")
             .groupBy("k").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")))
    ts = spark.createDataFrame([(k, t) for k, t in enumerate(grid)], "k int, threshold double")
    out = (F.broadcast(ts).join(above, "k", "left").withColumn("_j", F.lit(1))
           .join(F.broadcast(totals.withColumn("_j", F.lit(1))), "_j"))
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("bigint")
    fp = F.coalesce(F.col("fp"), F.lit(0)).cast("bigint")
    return out.select("threshold", (F.col("N") - fp).cast("bigint").alias("tn"), fp.alias("fp"),
                      (F.col("P") - tp).cast("bigint").alias("fn"), tp.alias("tp"))


def _rates(c: DataFrame) -> DataFrame:
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    return c.select(
        "threshold",
        _div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("recall"),
        _div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "tn", "fp", "fn", "tp")


def threshold_metrics(scored: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Accuracy, precision, recall, F1 and confusion counts at each threshold."""
    return _rates(_confusion_at(scored, REPORT_THRESHOLDS if thresholds is None else thresholds))


def best_f1_threshold(scored: DataFrame, grid: list[float] | None = None) -> DataFrame:
    """The grid threshold with the highest F1 (lowest on ties), and that F1."""
    rates = _rates(_confusion_at(scored, grid or f1_grid()))
    return rates.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).select("threshold", "f1")


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    c = _confusion_at(scored, [threshold])
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _div(a * s0 + b * s1, total)

    rows = F.array(row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
                   row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total))
    return c.select(F.explode(rows).alias("r"), "tn", "fp", "fn", "tp").select(
        "r.*", "tn", "fp", "fn", "tp")


def cv_summary(fold_metrics: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each metric across folds, per model."""
    metrics = metrics or ["roc_auc", "pr_auc", "logloss", "accuracy", "f1"]
    long = fold_metrics.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select("model", "m.*")
    return long.groupBy("model", "metric").agg(F.avg("value").alias("mean"),
                                               F.stddev_pop("value").alias("std"))
