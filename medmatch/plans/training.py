"""Training jobs: holdout reports, cross-validation, tuning and the out-of-time backtest."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, PipelineConfig
from ..operators import metrics as M
from ..operators import models as MD
from ..operators import sampling as S
from ..session import cut_lineage

PAIR_KEYS = ["u_id", "board_idx"]


def model_rows(pairs: DataFrame) -> DataFrame:
    """Pair table (doctor_id, board_id, features, applied) as clean model rows keyed by u_id, board_idx."""
    renamed = pairs.withColumnRenamed("doctor_id", "u_id").withColumnRenamed("board_id", "board_idx")
    return MD.training_rows(renamed)


def split_sizes(rows: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Rows of each label in the train and the validation part."""
    return S.stratified_holdout(rows, "applied", cfg.holdout_fraction, cfg.seed).groupBy("split", "applied").count()


def holdout_report(rows: DataFrame, specs: list[MD.ModelSpec], cfg: PipelineConfig = DEFAULT,
                   model_dir: str | None = None, fitted: dict | None = None) -> dict[str, DataFrame]:
    """Split 80/20 by label, fit each model on the train part and report on the rest.

    ``fitted`` may map model names to models already fitted on this
    split's train part (the split is repeatable: same rows, fraction and
    seed), so a long boosted fit is not repeated.

    Returns DataFrames: metrics (one row per model), roc and pr curves,
    importances or coefficients per model, and the split sizes.
    """
    split = cut_lineage(S.stratified_holdout(rows, "applied", cfg.holdout_fraction, cfg.seed))
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "valid")
    metrics, rocs, prs, tops = [], [], [], []
    fitted = dict(fitted or {})
    missing = [spec for spec in specs if spec.kind != "logistic" and spec.name not in fitted]
    if missing:
        fitted |= MD.fit_all(missing, train)
    for spec in specs:
        if spec.kind == "logistic":
            model, coef = MD.logistic_with_fallback(train)
            tops.append(coef.select(F.lit(spec.name).alias("model"), "feature",
                                    F.col("beta").alias("value"), "p_value"))
        else:
            model = fitted[spec.name]
            tops.append(MD.top_features(model).select(F.lit(spec.name).alias("model"), "feature",
                                                      F.col("importance").alias("value"),
                                                      F.lit(None).cast("double").alias("p_value")))
        if model_dir:
            MD.save_model(model, f"{model_dir}/{spec.name}")
        scored = cut_lineage(MD.score(model, valid).select(F.col("applied").alias("label"), "score"))
        metrics.append(M.binary_metrics(scored).withColumn("model", F.lit(spec.name)))
        rocs.append(M.roc_curve(scored).withColumn("model", F.lit(spec.name)))
        prs.append(M.pr_curve(scored).withColumn("model", F.lit(spec.name)))
    sizes = split.groupBy("split", "applied").count()

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return {"metrics": union(metrics), "roc": union(rocs), "pr": union(prs), "features": union(tops),
            "sizes": sizes}


def report_rows(report: dict[str, DataFrame]) -> DataFrame:
    """All parts of a holdout report in one long table: part, model, item, threshold, x and y.

    ``metrics`` have their value in y, ``features`` their importance or
    coefficient in y and its p-value in x, ``roc`` has fpr and tpr, ``pr``
    recall and precision, and ``sizes`` the label and its number of rows.
    """
    none = F.lit(None)

    def rows(part: str, name: str, model=F.col("model"), item=none, threshold=none, x=none, y=none) -> DataFrame:
        return report[part].select(F.lit(name).alias("part"), F.lit(model).cast("string").alias("model"), item.cast("string").alias("item"),
                                   threshold.cast("double").alias("threshold"), x.cast("double").alias("x"), y.cast("double").alias("y"))

    names = [c for c in report["metrics"].columns if c != "model"]
    report = {**report, "metrics": report["metrics"].unpivot("model", names, "item", "value")}
    return (rows("metrics", "metrics", item=F.col("item"), y=F.col("value"))
            .unionByName(rows("features", "features", item=F.col("feature"), x=F.col("p_value"), y=F.col("value")))
            .unionByName(rows("roc", "roc", threshold=F.col("threshold"), x=F.col("fpr"), y=F.col("tpr")))
            .unionByName(rows("pr", "pr", threshold=F.col("threshold"), x=F.col("recall"), y=F.col("precision")))
            .unionByName(rows("sizes", "sizes", model=none, item=F.col("split"), x=F.col("applied"), y=F.col("count"))))


def cross_validation(rows: DataFrame, specs: list[MD.ModelSpec], cfg: PipelineConfig = DEFAULT,
                     by_user: bool = False, model_dir: str | None = None):
    """Five-fold cross-validation (label-stratified, or grouped by applicant).

    Returns (fold data, fold metrics, summary, fitted models).
    """
    folded = (S.group_folds(rows, cfg.folds, "u_id", cfg.seed) if by_user
              else S.stratified_folds(rows, cfg.folds, "applied", cfg.seed))
    folded = cut_lineage(folded)
    fold_metrics, summary, fitted = MD.cross_validate(folded, specs, "fold", model_dir)
    return folded, cut_lineage(fold_metrics), summary, fitted


def tune_models(rows: DataFrame, kinds: list[str], trials: int = 30, cfg: PipelineConfig = DEFAULT,
                fixed: dict | None = None, store: str | None = None) -> tuple[DataFrame, dict[str, MD.BoostedModel]]:
    """Random search per model on the holdout split; the winners are fitted again side by side and returned.

    Returns the trials, the winners marked, and the winning models by kind.
    With ``store`` a stopped search goes on where it was, and the winners are
    saved under ``store/<kind>/winner``.
    """
    split = cut_lineage(S.stratified_holdout(rows, "applied", cfg.holdout_fraction, cfg.seed))
    tables, best = [], []
    for kind in kinds:
        table, params = MD.tune(split, kind, trials, cfg.seed, fixed, f"{store}/{kind}/trials" if store else None)
        chosen = F.col("params") == json.dumps(params, sort_keys=True)
        tables.append(table.withColumn("winner", chosen))
        best.append(MD.ModelSpec(kind, params, cfg.seed))
    winners = MD.fit_all(best, split.filter(F.col("split") == "train"))
    for kind, model in winners.items() if store else ():
        MD.save_model(model, f"{store}/{kind}/winner")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out, winners


def threshold_reports(scored: DataFrame, thresholds: list[float], calibrated: float) -> DataFrame:
    """Threshold reports labelled thr_<t>, plus thr_calib at the calibrated threshold."""
    calib = M.threshold_metrics(scored, [calibrated]).withColumn("label", F.lit("thr_calib"))
    if not thresholds:
        return calib
    fixed = M.threshold_metrics(scored, thresholds).withColumn(
        "label", F.concat(F.lit("thr_"), F.col("threshold").cast("string")))
    return fixed.unionByName(calib)


def threshold_pivot(reports: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Metrics by row, threshold labels by column, rounded to 4 decimals; thr_calib first."""
    metrics = metrics or ["accuracy", "precision", "recall", "f1"]
    labels = [r[0] for r in reports.select("label").distinct().collect()]
    order = (["thr_calib"] if "thr_calib" in labels else []) + sorted(l for l in labels if l != "thr_calib")
    long = reports.select("label", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("m")
    ).select("label", "m.*")
    wide = long.groupBy("metric").pivot("label", order).agg(F.first(F.bround("v", 4)))
    return wide.select("metric", *[F.col(f"`{o}`") for o in order])


def backtest(train_rows: DataFrame, test_rows: DataFrame, spec: MD.ModelSpec,
             cfg: PipelineConfig = DEFAULT, thresholds: list[float] | None = None) -> dict[str, DataFrame]:
    """Out-of-time check: five-fold training on one window, the last fold's model
    scores a later window, and thresholds are compared in one summary.

    The calibrated threshold is the best-F1 grid point on the last fold's own
    held-out rows, never on the test window it is reported on.
    """
    thresholds = thresholds or M.REPORT_THRESHOLDS
    folded, fold_metrics, summary, fitted = cross_validation(train_rows, [spec], cfg)
    last = max(k for (_, k) in fitted)
    model = fitted[(spec.name, last)]
    held = MD.score(model, folded.filter(F.col("fold") == last)).select(
        F.col("applied").alias("label"), "score")
    calibrated = M.best_f1_threshold(held).first()["threshold"]
    scored = cut_lineage(MD.score(model, test_rows).select(F.col("applied").alias("label"), "score"))
    reports = threshold_reports(scored, thresholds, calibrated)
    return {"fold_metrics": fold_metrics, "cv_summary": summary, "reports": reports,
            "summary": threshold_pivot(reports), "test_metrics": M.binary_metrics(scored)}
