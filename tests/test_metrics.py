"""Metrics on hand cases and against brute force on tied scores."""

import math

import numpy as np
import pytest

from medmatch.operators import metrics as M


def scored(spark, labels, scores):
    return spark.createDataFrame([(int(l), float(s)) for l, s in zip(labels, scores)], "label int, score double")


def test_hand_case(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    r = M.binary_metrics(df).first()
    assert r.roc_auc == pytest.approx(0.75) and r.pr_auc == pytest.approx(0.8333, abs=1e-4)
    assert r.logloss == pytest.approx(0.4723, abs=1e-4) and r.accuracy == 0.75
    assert r.f1 == pytest.approx(0.6667, abs=1e-4)
    b = M.best_f1_threshold(df).first()
    assert b.threshold == pytest.approx(0.11) and b.f1 == pytest.approx(0.8)


def brute(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    ap, prev = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        sel = scores >= t
        tp = (sel & (labels == 1)).sum()
        rec = tp / len(pos)
        ap += (rec - prev) * tp / sel.sum()
        prev = rec
    return auc, ap


def test_against_brute_force(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400) * 0.3 + labels * 0.2, 2)
    r = M.binary_metrics(scored(spark, labels, scores)).first()
    auc, ap = brute(labels, scores)
    assert r.roc_auc == pytest.approx(auc) and r.pr_auc == pytest.approx(ap)
    grid = M.f1_grid()
    best = max(grid, key=lambda t: (f1_at(labels, scores, t), -t))
    b = M.best_f1_threshold(scored(spark, labels, scores)).first()
    assert b.threshold == best and b.f1 == pytest.approx(f1_at(labels, scores, best))
    tm = {r.threshold: r for r in M.threshold_metrics(scored(spark, labels, scores)).collect()}
    for t in M.REPORT_THRESHOLDS:
        assert tm[t].f1 == pytest.approx(f1_at(labels, scores, t))


def f1_at(labels, scores, t):
    pred = scores >= t
    tp = (pred & (labels == 1)).sum()
    fp = (pred & (labels == 0)).sum()
    fn = (~pred & (labels == 1)).sum()
    return 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)


def test_curves(spark):
    df = scored(spark, [0, 0, 1, 1, 1, 0], [0.1, 0.4, 0.35, 0.8, 0.8, 0.2])
    roc = sorted((r.fpr, r.tpr) for r in M.roc_curve(df).collect())
    assert roc[0] == (0.0, 0.0) and roc[-1] == (1.0, 1.0)
    pr = M.pr_curve(df).collect()
    assert pr[-1].threshold is None and (pr[-1].precision, pr[-1].recall) == (1.0, 0.0)
    assert min(r.recall for r in pr[:-1]) > 0 and max(r.recall for r in pr) == 1.0


def test_roc_points_stay_unless_both_steps_are_equal(spark):
    def curve(labels, scores):
        return [(r.threshold, r.fpr, r.tpr) for r in M.roc_curve(scored(spark, labels, scores)).collect()]

    assert curve([0, 0, 1, 1], [.1, .4, .35, .8]) == [(None, 0, 0), (.8, 0, .5), (.4, .5, .5), (.35, .5, 1), (.1, 1, 1)]
    assert [t for t, _, _ in curve([1, 1, 1, 1, 0], [.9, .8, .7, .6, .1])] == [None, .9, .6, .1]
    assert [t for t, _, _ in curve([1, 1, 1, 1, 0], [.9, .8, .8, .6, .1])] == [None, .9, .8, .6, .1]
    assert curve([1, 1], [.2, .9]) == [(None, None, 0), (.9, None, .5), (.2, None, 1)]


def test_one_class_auc_is_null(spark):
    assert M.binary_metrics(scored(spark, [1, 1], [0.2, 0.9])).first().roc_auc is None


def test_cv_summary(spark):
    df = spark.createDataFrame([("m", 1, 0.7), ("m", 2, 0.9)], "model string, fold int, roc_auc double")
    r = M.cv_summary(df, ["roc_auc"]).first()
    assert r["mean"] == pytest.approx(0.8) and r["std"] == pytest.approx(0.1)
    assert not math.isnan(r["std"])


def test_curves_hold_billions_of_rows_per_class(spark, monkeypatch):
    from medmatch.operators import metrics as M
    big = 4_000_000_000
    counts = spark.createDataFrame([(0.9, 3 * big, big), (0.5, big, big), (0.1, big, 3 * big)], "score double, pos long, neg long")
    monkeypatch.setattr(M, "score_counts", lambda scored: counts)
    scored = spark.createDataFrame([(0.9, 1), (0.1, 0)], "score double, label int")
    assert abs(M.binary_metrics(scored).first().roc_auc - 0.74) < 1e-12
    assert [(r.fpr, r.tpr) for r in M.roc_curve(scored).collect()] == [(0.0, 0.0), (0.2, 0.6), (0.4, 0.8), (1.0, 1.0)]
