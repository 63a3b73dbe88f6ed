"""Runnable model, report and storage jobs over a folder's labelled pairs.

The pair table of a window is built once per state of the folder's tables and
kept in the shared folder; so are the two boosted models, fitted on the
holdout's train part. The training, scoring, importance, attribution and
holdout jobs share them. All fits have their full sizes (600 and 1,000 trees).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, FEATURES, TEST_WINDOW, PipelineConfig
from ..operators import drift
from ..operators import explain as X
from ..operators import models as MD
from ..operators import postings as P
from ..operators import sampling as S
from ..operators import shortlist
from ..operators import users as U
from ..session import cut_lineage, scratch_path, stage, stage_root
from ..sources import io
from ..sources.tables import Sources
from . import enrichment, training, views


def stage_pairs(spark: SparkSession, folder: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """The labelled pairs of one window, built once."""
    return stage(spark, folder, f"pairs_{cfg.window_start}_{cfg.window_end}",
                 lambda: enrichment.training_pairs_of(Sources(spark, folder), cfg))


def _rows(spark, folder, cfg=DEFAULT):
    return training.model_rows(stage_pairs(spark, folder, cfg))


def _split(spark, folder):
    split = S.stratified_holdout(_rows(spark, folder), "applied", DEFAULT.holdout_fraction, DEFAULT.seed)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "valid")


DEPTH = MD.ModelSpec("boosted_depth")
LEAVES = MD.ModelSpec("boosted_leaves")
LOGISTIC = MD.ModelSpec("logistic")


def _model_path(spark, folder, spec) -> str:
    """A model fitted on the holdout's train part; both boosted models are fitted and stored once per source folder."""
    path = stage_root(spark, folder, f"model_{spec.name}")
    if not MD.is_saved(path):
        train, _ = _split(spark, folder)
        for name, model in MD.fit_all([DEPTH, LEAVES], train).items():
            MD.save_model(model, stage_root(spark, folder, f"model_{name}"))
    return path


def _fitted(spark, folder, spec):
    return MD.load_model(_model_path(spark, folder, spec))[0]


def _fit_report(spark, folder, spec):
    _, valid = _split(spark, folder)
    model = _fitted(spark, folder, spec)
    return MD.evaluate(MD.score(model, valid)).select(F.lit(spec.name).alias("model"), "*")


def training_rows(spark, folder):
    return _rows(spark, folder)


def train_boosted_depth(spark, folder):
    return _fit_report(spark, folder, DEPTH)


def train_boosted_leaves(spark, folder):
    return _fit_report(spark, folder, LEAVES)


def logistic_coefficients(spark, folder):
    train, _ = _split(spark, folder)
    return MD.logistic_coefficients(train)


def logistic_balanced(spark, folder):
    train, _ = _split(spark, folder)
    return MD.logistic_balanced(train)[1]


def cross_validate(spark, folder):
    _, fold_metrics, _, _ = training.cross_validation(_rows(spark, folder), [DEPTH, LEAVES, LOGISTIC],
                                                      model_dir=scratch_path(spark, "fold-models"))
    return fold_metrics


def cv_summary(spark, folder):
    _, _, summary, _ = training.cross_validation(_rows(spark, folder), [DEPTH, LEAVES, LOGISTIC])
    return summary


def tune_models(spark, folder):
    table, _ = training.tune_models(_rows(spark, folder), ["boosted_depth", "boosted_leaves"], trials=30,
                                    store=stage_root(spark, folder, "search"))
    return table


def score_pairs(spark, folder):
    return MD.score_pairs(_model_path(spark, folder, DEPTH), stage_pairs(spark, folder))


def top_features(spark, folder):
    return MD.top_features(_fitted(spark, folder, DEPTH))


def holdout_report(spark, folder):
    fitted = {s.name: _fitted(spark, folder, s) for s in (DEPTH, LEAVES)}
    return training.report_rows(training.holdout_report(_rows(spark, folder), [DEPTH, LEAVES, LOGISTIC], fitted=fitted))


def _attributions(spark, folder):
    rows = _rows(spark, folder)
    return X.attribution_values(rows, _fitted(spark, folder, DEPTH), ["u_id", "board_idx"])


def attribution_values(spark, folder):
    return _attributions(spark, folder)


def attribution_summary(spark, folder):
    return X.attribution_summary(_attributions(spark, folder))


def attribution_histogram(spark, folder):
    return X.attribution_histogram(_attributions(spark, folder), "similarity")


TEST_CFG = PipelineConfig(window_start=TEST_WINDOW[0], window_end=TEST_WINDOW[1], as_of="2025-09")


def _backtest(spark, folder):
    return training.backtest(_rows(spark, folder), _rows(spark, folder, TEST_CFG), DEPTH)


def out_of_time_backtest(spark, folder):
    return _backtest(spark, folder)["summary"]


def threshold_pivot(spark, folder):
    return training.threshold_pivot(_backtest(spark, folder)["reports"])


def feature_drift(spark, folder):
    """How the features of real applications moved between the training year and the test month."""
    train, test = (stage_pairs(spark, folder, cfg).filter(F.col("applied") == 1) for cfg in (DEFAULT, TEST_CFG))
    return drift.feature_drift(train, test, FEATURES)


SHORTLIST_DAY = "2025-09-01"


def posting_shortlist(spark, folder):
    """For every posting open on the first day after training, the 20 matching doctors most likely to apply."""
    src = Sources(spark, folder)
    opened = P.job_features(P.open_rows(src.postings, SHORTLIST_DAY), src.posting_codes, src.code_dict, src.companies)
    jobs = views.job_side(views.job_view(opened, src.gazetteer, enrichment.rewrites(src)))
    users = views.user_side(stage(spark, folder, "user_view", lambda: enrichment.user_view_of(src)))
    applied = src.applications.filter(F.col("apply_ts") < F.lit(SHORTLIST_DAY).cast("timestamp")).select("u_id", "board_idx").distinct()
    model = _fitted(spark, folder, DEPTH)
    pairs = shortlist.specialty_candidates(users, jobs, applied)
    return cut_lineage(shortlist.best_candidates(pairs, views.pair_features(), lambda rows: MD.score(model, rows)))


def latest_snapshot(spark, folder):
    root = scratch_path(spark, "pair-snapshots")
    pairs = stage_pairs(spark, folder)
    io.write_snapshot(pairs.filter(F.col("applied") == 1), root, "20250101T000000000000")
    io.write_snapshot(pairs, root, "20250201T000000000000")
    return io.latest_snapshot(spark, root)


def report_store(spark, folder):
    root = scratch_path(spark, "reports")
    scored = training.model_rows(stage_pairs(spark, folder)).select(
        F.col("applied").alias("label"), F.col("similarity").alias("score"))
    for t in (0.5, 0.6):
        io.write_report(training.threshold_reports(scored, [t], 0.5).filter(F.col("label") != "thr_calib")
                        .drop("label"), f"{root}/thr_{t}")
    io.write_report(training.threshold_reports(scored, [], 0.45).drop("label"), f"{root}/thr_calib")
    io.write_report(training.split_sizes(_rows(spark, folder)), f"{root}/split_sizes")
    return io.scan_reports(spark, f"{root}/thr_*")


def union_extracts(spark, folder):
    """Résumé extracts in two chunks (even and odd ids) with different columns, appended by name."""
    resumes = Sources(spark, folder).resumes
    a = resumes.filter(F.col("resume_idx") % 2 == 0).select("resume_idx", "u_id", "title")
    b = resumes.filter(F.col("resume_idx") % 2 == 1).select("resume_idx", "u_id", "content")
    return U.union_extracts(a, b).select("resume_idx", "u_id", "title", "content")


UNION_EXTRACTS_SQL = """
SELECT resume_idx, u_id, CASE WHEN resume_idx % 2 = 0 THEN title END AS title,
       CASE WHEN resume_idx % 2 = 1 THEN content END AS content FROM resumes"""
