"""Enrichment with in-process fake resolvers, models on a planted signal, attributions,
storage round trips and restartable stream ingestion."""

import json
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from medmatch.config import FEATURES
from medmatch.operators import enrich as E
from medmatch.operators import metrics as M
from medmatch.operators import models as MD
from medmatch.plans import training, views
from medmatch.session import scratch_path
from medmatch.sources import io
from medmatch.streaming import ingest

# Addresses below are made up for the tests.
PLACES = {"서울 남구 가로 1": (37.5, 127.0), "부산 동구 나로 2": (35.1, 129.0), "서울": (37.56, 126.97)}


def fake_geocoder(addresses):
    out = []
    for a in addresses:
        if a == "boom":
            raise RuntimeError("service down")
        out.append(PLACES.get(a))
    return out


def fake_cleaner(addresses):
    return [a.split(",")[0].strip() for a in addresses]


def test_geocode_cache_second_run_resolves_nothing(spark):
    cache = scratch_path(spark, "test-cache")
    df = spark.createDataFrame([(" 서울 남구 가로 1 ",), ("부산 동구 나로 2",), ("nowhere",), ("boom",), ("  ",)],
                               "address string")
    first = {r.address: r.status for r in E.geocode_table(df, fake_geocoder, cache, cache_failures=True).collect()}
    assert first == {"서울 남구 가로 1": "ok", "부산 동구 나로 2": "ok", "nowhere": "empty", "boom": "error"}
    stored = E.read_cache(spark, cache)
    assert E.address_worklist(df.select(F.trim("address").alias("address")).filter("address <> ''"),
                              stored).count() == 0

    def failing(addresses):
        raise AssertionError("a cached address was resolved again")

    again = {r.address: r.status for r in E.geocode_table(df, failing, cache, cache_failures=True).collect()}
    assert again == first


def test_geocode_users_and_jobs(spark):
    users = spark.createDataFrame([("u1", "서울 남구 가로 1, 3층", None), ("u2", "-", "부산 동구 나로 2")],
                                  "u_id string, home_addr string, office_addr string")
    pts = {r.u_id: r for r in E.geocode_users(users, fake_geocoder, fake_cleaner).collect()}
    assert pts["u1"].home_lat == 37.5 and pts["u1"].home_stage == "cleaned"
    assert pts["u2"].home_lat is None and pts["u2"].office_stage == "direct"
    jobs = spark.createDataFrame([(1, "부산 동구 나로 2", "부산"), (2, "x, y", "서울"), (3, None, None)],
                                 "board_idx long, address string, region string")
    cache = scratch_path(spark, "test-cache")
    out, attempts, cleaning = E.geocode_jobs(jobs, fake_geocoder, fake_cleaner, cache)
    got = {r.board_idx: (r.geo_stage, r.org_lat) for r in out.collect()}
    assert got == {1: ("address", 35.1), 2: ("region", 37.56), 3: (None, None)}
    assert sorted(tuple(r) for r in attempts.select("board_idx", "stage", "address", "status").collect()) == [
        (1, "address", "부산 동구 나로 2", "ok"), (2, "address", "x, y", "empty"), (2, "region", "서울", "ok")]
    assert [tuple(r) for r in cleaning.collect()] == [(2, "x, y", None)]
    more = jobs.unionByName(spark.createDataFrame([(4, "서울 남구 가로 1, 3층", None)], jobs.schema))
    _, attempts, _ = E.geocode_jobs(more, fake_geocoder, fake_cleaner, cache)
    assert sorted(tuple(r) for r in attempts.select("board_idx", "stage", "address", "status").collect()) == [
        (4, "address", "서울 남구 가로 1, 3층", "empty"), (4, "cleaned", "서울 남구 가로 1", "ok")]


def test_answers_of_tables_prefer_usable_rows(spark):
    places = spark.createDataFrame([("a 1", None, None), ("a 1", 37.0, 127.0), ("a 1", 36.0, 128.0)], "address string, lat double, lon double")
    replies = spark.createDataFrame([("a 1, 2층", None), ("a 1, 2층", "''"), ("a 1, 2층", " 'a 1 2' ")], "raw string, cleaned string")
    asked = spark.createDataFrame([("a 1",), ("a 1, 2층",)], "address string")
    assert {r.address: (r.lat, r.status) for r in E.geocode_table(asked, places).collect()} == {"a 1": (36.0, "ok"), "a 1, 2층": (None, "empty")}
    assert {r.raw: r.cleaned for r in E.clean_address_table(asked, replies).collect()} == {"a 1": None, "a 1, 2층": "a 1 2"}


def test_cleaner_reply_validation(spark):
    df = spark.createDataFrame([("a1",), ("b2",)], "address string")
    replies = {"a1": ' "서울 남구 가로 1" ', "b2": "'ab'"}
    out = {r.raw: r.cleaned for r in E.clean_address_table(df, lambda xs: [replies[x] for x in xs]).collect()}
    assert out == {"a1": "서울 남구 가로 1", "b2": None}


def test_texts_are_cleaned_once_for_their_embedding(spark):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def clean(text):
        cleaned.add(1)
        return text

    texts = spark.createDataFrame([(k, f"text {k % 3}") for k in range(12)] + [(12, " "), (13, None)], "k int, text string")
    found = E.embed_table(texts.select("k", clean("text").alias("text")), "k", "text").collect()
    assert {r.k for r in found if r.vector is None} == {12, 13} and len(found) == 14
    assert cleaned.value == 14


@pytest.mark.parametrize("view, key, text, columns", [(views.user_view, "u_id", "resume_text", views.USER_VIEW_INPUT),
                                                      (views.job_view, "board_idx", "content", views.JOB_VIEW_INPUT)])
def test_views_work_their_raw_table_out_once(spark, view, key, text, columns):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def working_out(x):
        made.add(1)
        return x

    places = spark.createDataFrame([(a, *p) for a, p in PLACES.items()], "address string, lat double, lon double")
    raw = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in columns]).withColumn(text, working_out(key))
    found = view(raw, places, spark.createDataFrame([], "raw string, cleaned string"))
    assert (found.where("embedding is not null").count(), made.value) == (3, 3)


def test_embedding_batches_fail_alone(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(10)] + [(99, "  ")], "k int, t string")

    def embed(batch):
        if "text 3" in batch:
            raise RuntimeError("batch failed")
        return [[1.0, float(len(b))] for b in batch]

    got = {r.k: r.vector for r in E.embed_table(texts, "k", "t", embed, batch_size=2, parallelism=1).collect()}
    missing = [k for k, v in got.items() if v is None]
    assert 99 in missing and 3 in missing and len(missing) <= 3
    lexical = E.embed_table(texts, "k", "t", "hashing", dim=16).collect()
    assert all(len(r.vector) == 16 for r in lexical if r.k != 99)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 1500
    x = rng.normal(size=(n, len(FEATURES)))
    y = ((x[:, 0] + 0.5 * x[:, 6] + rng.normal(scale=0.5, size=n)) > 0).astype(int)
    rows = [tuple([i] + [float(v) for v in x[i]] + [int(y[i])]) for i in range(n)]
    schema = "id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", applied int"
    return spark.createDataFrame(rows, schema).cache()


def test_boosted_model_recovers_signal_and_reloads(spark, planted):
    model = MD.fit(MD.ModelSpec("boosted_depth", {"trees": 10, "max_depth": 3}), planted)
    top = [r.feature for r in MD.top_features(model).collect()]
    assert top[0] == FEATURES[0]
    auc = MD.evaluate(MD.score(model, planted)).first().roc_auc
    assert auc > 0.85
    path = scratch_path(spark, "test-model")
    MD.save_model(model, path)
    again = MD.score_pairs(path, planted).select("id", F.col("score").alias("s2"))
    diff = MD.score(model, planted).join(again, "id").select(F.max(F.abs(F.col("score") - F.col("s2")))).first()[0]
    assert diff < 1e-12


def test_rows_are_scored_once_for_their_metrics(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(x):
        scored.add(1)
        return x / 10

    rows = spark.range(10).select((F.col("id") % 2).cast("int").alias("applied"), score("id").alias("score"))
    assert MD.evaluate(rows).first().roc_auc == pytest.approx(0.6)
    assert scored.value == 10


def test_every_pair_is_scored_without_a_label(spark, planted):
    path = scratch_path(spark, "test-model")
    MD.save_model(MD.fit(MD.ModelSpec("boosted_depth", {"trees": 3, "max_depth": 2}), planted), path)
    holes = planted.drop("applied").withColumn(FEATURES[0], F.when(F.col("id") % 2 == 0, F.col(FEATURES[0])))
    scored = MD.score_pairs(path, holes)
    assert scored.count() == planted.count() and scored.where("score is null or isnan(score)").count() == 0


def plain_log_odds(forest, row):
    """Sum of the leaves that one row reaches, by walking every tree."""
    total = 0.0
    for node in forest.roots:
        while forest.feature[node] >= 0:
            value, left, right = row[forest.feature[node]], forest.left[node], forest.right[node]
            below = forest.cover[left] >= forest.cover[right] if np.isnan(value) else value <= forest.threshold[node]
            node = left if below else right
        total += forest.value[node]
    return total


def test_scores_equal_a_walk_through_the_trees(spark, planted):
    specs = [MD.ModelSpec("boosted_depth", {"trees": 5}), MD.ModelSpec("boosted_leaves", {"trees": 5, "num_leaves": 150, "min_child_samples": 2})]
    x = planted.select(*FEATURES).limit(300).toPandas().to_numpy()
    x[::3, 0], x[::4, 6] = np.nan, np.nan
    for model in MD.fit_all(specs, planted).values():
        found = MD.B.LeafSets(model.forest, len(FEATURES)).log_odds(x)
        assert found == pytest.approx([plain_log_odds(model.forest, row) for row in x], abs=1e-12)


def test_long_trials_are_fitted_together(spark, planted, monkeypatch):
    waves, fit = [], MD.B.fit_forests

    def noted(spark, cells, fits, keep_trees=True):
        waves.append([params["max_depth"] for _, params, _ in fits])
        return fit(spark, cells, fits, keep_trees)

    monkeypatch.setattr(MD.B, "fit_forests", noted)
    rows = planted.withColumn("split", F.when(F.col("id") % 5 == 0, "valid").otherwise("train"))
    table, _ = MD.tune(rows, "boosted_depth", 6, base={"trees": 2}, wave=2)
    depths_in_turn = [depth for wave in waves for depth in wave]
    assert depths_in_turn == sorted(depths_in_turn, reverse=True) and len(waves) == 3
    assert [r.trial for r in table.collect()] == list(range(6))


def test_logistic_reports(spark, planted):
    coef = {r.feature: r for r in MD.logistic_coefficients(planted).collect()}
    assert coef[FEATURES[0]].beta > 0 and coef[FEATURES[0]].p_value < 1e-6
    _, bal = MD.logistic_balanced(planted)
    assert {r.feature for r in bal.collect()} == set(FEATURES)


@pytest.mark.parametrize("fit", [MD.logistic_coefficients, MD.logistic_balanced])
def test_linear_fits_work_their_rows_out_once(spark, planted, fit):
    read = spark.sparkContext.accumulator(0)

    @F.pandas_udf("double")
    def counted(values: pd.Series) -> pd.Series:
        read.add(len(values))
        return values

    fit(planted.withColumn(FEATURES[0], counted(F.col(FEATURES[0]).cast("double"))))
    assert read.value == planted.count()


def test_dependent_features_fall_back_to_the_balanced_model(spark, planted):
    twins = planted.withColumn(FEATURES[1], F.col(FEATURES[0]))
    model, coef = MD.logistic_with_fallback(twins)
    assert {r.feature for r in coef.collect()} == set(FEATURES)
    assert MD.evaluate(MD.score(model, twins)).first().roc_auc > 0.85


def test_holdout_report_scores_the_model_it_shows(spark, planted):
    rows = planted.withColumn("u_id", F.col("id").cast("string")).withColumn("board_idx", F.col("id"))
    specs = [MD.ModelSpec("logistic"), MD.ModelSpec("boosted_depth", {"trees": 5, "max_depth": 3})]
    report = training.holdout_report(rows, specs)
    assert {r.model: r.roc_auc > 0.85 for r in report["metrics"].collect()} == {s.name: True for s in specs}
    shown = {r.feature: r.value for r in report["features"].where("model = 'logistic'").collect()}
    assert max(shown, key=shown.get) == FEATURES[0]
    held = {r.applied: r["count"] for r in report["sizes"].where("split = 'valid'").collect()}
    assert held == {r.applied: -(-r["count"] // 5) for r in planted.groupBy("applied").count().collect()}


def test_cross_validation_reports_the_logistic_model(spark, planted):
    folded = planted.withColumn("fold", F.col("id") % 2 + 1)
    metrics, summary, fitted = MD.cross_validate(folded, [MD.ModelSpec("logistic")])
    assert sorted((r.model, r.fold) for r in metrics.collect()) == sorted(fitted) == [("logistic", 1), ("logistic", 2)]
    assert metrics.where("roc_auc > 0.7").count() == 2 and summary.count() > 0


def test_grouped_metrics_equal_those_of_one_table(spark):
    rng = np.random.default_rng(5)
    rows = [(m, int(y), float(s)) for m in ("a", "b") for y, s in zip(rng.integers(0, 2, 200), rng.integers(0, 20, 200) / 20)]
    rows += [("c", 1, 0.5), ("c", 1, 0.25)]
    frame = spark.createDataFrame(rows, "model string, label int, score double")
    counts = frame.groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    for found in M.metrics_by(counts, ["model"]).collect():
        plain = M.binary_metrics(frame.where(F.col("model") == found.model).drop("model")).first()
        assert [found[m] for m in MD.METRIC_NAMES] == pytest.approx([plain[m] for m in MD.METRIC_NAMES])


def depths(forest):
    reached = {}
    for root in forest.roots:
        stack = [(root, 0)]
        while stack:
            node, depth = stack.pop()
            reached.setdefault(root, []).append(depth) if forest.feature[node] < 0 else stack.extend(
                [(forest.left[node], depth + 1), (forest.right[node], depth + 1)])
    return reached.values()


def test_trees_keep_their_limit_of_depth_or_of_leaves(spark, planted):
    specs = [MD.ModelSpec("boosted_depth", {"trees": 5, "max_depth": 4}),
             MD.ModelSpec("boosted_leaves", {"trees": 5, "num_leaves": 20, "min_child_samples": 5})]
    by_depth, by_leaves = MD.fit_all(specs, planted).values()
    assert max(max(d) for d in depths(by_depth.forest)) == 4
    assert max(len(d) for d in depths(by_leaves.forest)) == 20 and max(max(d) for d in depths(by_leaves.forest)) > 5


def plain_first_split(x, y):
    """Feature and value of the best first split by brute force over all values."""
    weight = (y == 0).sum() / (y == 1).sum()
    gradient, hessian = np.where(y == 1, -weight, 1) / 2, np.where(y == 1, weight, 1) / 4

    def strength(part):
        return gradient[part].sum() ** 2 / hessian[part].sum()

    tries = [(strength(x[:, f] <= v) + strength(x[:, f] > v), f, v) for f in range(x.shape[1]) for v in sorted(set(x[:, f]))[:-1]]
    return max(tries)[1:]


def test_the_first_split_is_the_best_of_all(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 9, (300, len(FEATURES))).astype(float)
    y = (x[:, 3] + rng.normal(scale=3, size=300) > 5).astype(int)
    frame = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], ", ".join(f"{f} double" for f in FEATURES) + ", applied int")
    forest = MD.fit(MD.ModelSpec("boosted_leaves", {"trees": 1, "num_leaves": 2, "colsample": 1.0, "min_child_samples": 1}), frame).forest
    assert (forest.feature[0], forest.threshold[0]) == plain_first_split(x, y)


def test_all_folds_are_validated_and_saved(spark, planted):
    folded = planted.withColumn("fold", (F.col("id") % 3 + 1).cast("int"))
    path = scratch_path(spark, "test-folds")
    specs = [MD.ModelSpec("boosted_depth", {"trees": 10}), MD.ModelSpec("boosted_leaves", {"trees": 10})]
    metrics, summary, fitted = MD.cross_validate(folded, specs, model_dir=path)
    assert set(fitted) == {(s.name, k) for s in specs for k in (1, 2, 3)} and summary.count() == 10
    for row in metrics.collect():
        held = MD.score(MD.load_model(f"{path}/{row.model}/fold={row.fold}")[0], folded.where(F.col("fold") == row.fold))
        assert MD.evaluate(held).first().roc_auc == pytest.approx(row.roc_auc) and row.roc_auc > 0.8


def test_a_stopped_search_goes_on_and_its_winner_is_saved(spark, planted, monkeypatch):
    rows = planted.withColumn("u_id", F.col("id").cast("string")).withColumn("board_idx", F.col("id"))
    store, fitted, fit = scratch_path(spark, "test-search"), [], MD.B.fit_forests

    def stops_after_one(spark, cells, fits, keep_trees=True):
        if not keep_trees:
            fitted.append(len(fits))
            if len(fitted) == 2:
                raise RuntimeError("stopped")
        return fit(spark, cells, fits, keep_trees)

    monkeypatch.setattr(MD.B, "fit_forests", stops_after_one)
    with pytest.raises(RuntimeError):
        training.tune_models(rows, ["boosted_depth"], 6, fixed={"trees": 5}, store=store)
    trials, winners = training.tune_models(rows, ["boosted_depth"], 6, fixed={"trees": 5}, store=store)
    assert fitted == [4, 2, 2]
    best = trials.where("winner").first()
    assert best.roc_auc == trials.agg(F.max("roc_auc")).first()[0] and trials.count() == 6
    assert (MD.load_model(f"{store}/boosted_depth/winner")[0].forest.value == winners["boosted_depth"].forest.value).all()


def test_snapshots_and_reports(spark):
    root = scratch_path(spark, "test-snap")
    with pytest.raises(io.NoSnapshotError):
        io.latest_snapshot(spark, root)
    io.write_snapshot(spark.createDataFrame([(1,)], "a int"), root, "20240101T000000000000")
    io.write_snapshot(spark.createDataFrame([(2,), (3,)], "a int"), root, "20240201T000000000000")
    assert sorted(r.a for r in io.latest_snapshot(spark, root).collect()) == [2, 3]
    rep = scratch_path(spark, "test-rep")
    io.write_report(spark.createDataFrame([(0.5, 0.9)], "threshold double, f1 double"), f"{rep}/thr_0.5")
    io.write_report(spark.createDataFrame([(0.42, 0.8)], "threshold double, f1 double"), f"{rep}/thr_calib")
    labels = sorted(r.label for r in io.scan_reports(spark, f"{rep}/thr_*").collect())
    assert labels == ["thr_0.5", "thr_calib"]


def test_stream_ingest_survives_restart(spark):
    src_dir = tempfile.mkdtemp(prefix="ingest-src-")
    root = scratch_path(spark, "test-ingest")
    ts = pd.Timestamp("2025-01-01")
    # made-up application rows: repeats, a null user and a late row
    parts = [
        [(1, "a", ts), (1, "a", ts), (2, "b", ts + pd.Timedelta(days=1))],
        [(1, "a", ts - pd.Timedelta(days=3)), (3, None, ts)],
        [(2, "b", ts + pd.Timedelta(days=5)), (1, "A", ts)],
    ]
    schema = "board_idx long, u_id string, apply_ts timestamp_ntz"
    for i, rows in enumerate(parts[:2]):
        spark.createDataFrame(pd.DataFrame(rows, columns=["board_idx", "u_id", "apply_ts"]), schema) \
            .coalesce(1).write.parquet(f"{src_dir}/part{i}")
    ingest.ingest_all(spark, f"{src_dir}/*", root, max_files_per_trigger=1)
    spark.createDataFrame(pd.DataFrame(parts[2], columns=["board_idx", "u_id", "apply_ts"]), schema) \
        .coalesce(1).write.parquet(f"{src_dir}/part2")
    edges = {(r.board_idx, r.u_id): r for r in ingest.ingest_all(spark, f"{src_dir}/*", root, 1).collect()}
    assert set(edges) == {(1, "a"), (2, "b"), (1, "A")}
    assert edges[(1, "a")].n_rows == 3 and edges[(1, "a")].first_ts == ts - pd.Timedelta(days=3)
    assert edges[(2, "b")].last_ts == ts + pd.Timedelta(days=5)
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
