"""Laws of negative sampling, splits and folds; ranking primitives."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from medmatch.operators import postings as P
from medmatch.operators import sampling as S
from medmatch.operators import users as U
from medmatch.operators.ranking import dense_row_index, running_totals
from medmatch.sources.tables import Sources

from .conftest import scale_dir


def test_small_quota_cases(spark):
    jobs = spark.createDataFrame([(j,) for j in range(10)], "board_idx long")
    edges = [("a", j) for j in range(2)] + [("b", j) for j in range(4)] + [("c", j) for j in range(10)]
    pos = spark.createDataFrame(edges, "u_id string, board_idx long")
    got = S.negative_sampling(pos, jobs, 3, 42).toPandas()
    counts = got.groupby("u_id").size().to_dict()
    assert counts == {"a": 6, "b": 6}
    assert not set(map(tuple, got.values.tolist())) & set(edges)
    assert not got.duplicated().any()


def test_busy_applicant_draws_from_all_postings(spark):
    # one applicant needs several blocks of draws, another nearly every posting, others a few
    n = 12_000
    jobs = spark.range(n).select((F.col("id") * 3).alias("board_idx"))
    busy = spark.range(2_500).select(F.lit("busy").alias("u_id"), (F.col("id") * 3).alias("board_idx"))
    nearly_all = spark.range(n - 5).select(F.lit("all"), F.col("id") * 3)
    few = spark.range(200).select(F.concat(F.lit("u"), "id"), F.col("id") * 3)
    pos = busy.union(nearly_all).union(few)
    got = S.negative_sampling(pos, jobs, 3, 42).toPandas()
    counts = got.groupby("u_id").size().to_dict()
    assert counts.pop("busy") == 7_500 and counts.pop("all") == 5
    assert set(counts.values()) == {3} and len(counts) == 200
    assert not got.duplicated().any() and (got.board_idx % 3 == 0).all()
    assert got.merge(pos.toPandas(), on=["u_id", "board_idx"]).empty
    drawn = got[got.u_id == "busy"].board_idx // 3
    spread = drawn.sub(2_500).floordiv(950).value_counts()  # ten equal ranges of unapplied postings
    assert len(spread) == 10 and spread.min() > 670 and spread.max() < 830


@pytest.fixture(scope="module")
def window(spark):
    src = Sources(spark, scale_dir("odd"))
    kept = P.online_postings(src.postings, "2024-09-01", "2025-08-31")
    return U.posting_applications(src.applications, kept), kept


def test_negative_sampling_laws(spark, window):
    edges, kept = window
    neg = S.negative_sampling(edges, kept, 3, 42).toPandas()
    e = edges.toPandas()
    n = kept.count()
    p = e.groupby("u_id").size()
    expected = {u: min(3 * c, n - c) for u, c in p.items() if min(3 * c, n - c) > 0}
    assert neg.groupby("u_id").size().to_dict() == expected
    assert not neg.duplicated().any()
    assert len(neg.merge(e, on=["u_id", "board_idx"])) == 0
    again = S.negative_sampling(edges.repartition(5), kept.repartition(3), 3, 42).toPandas()
    def key(d):
        return sorted(map(tuple, d[["u_id", "board_idx"]].values.tolist()))
    assert key(again) == key(neg)


def test_splits_and_folds(spark, window):
    edges, kept = window
    pairs = S.labelled_pairs(edges, kept, 3, 42).cache()
    df = pairs.toPandas()
    assert not df.duplicated(["u_id", "board_idx"]).any()
    ho = S.stratified_holdout(pairs).toPandas()
    for _, g in ho.groupby("applied"):
        assert (g.split == "valid").sum() == math.ceil(len(g) * 0.2 - 1e-9)
    fo = S.stratified_folds(pairs).toPandas()
    assert len(fo) == len(df) and set(fo.fold) == {1, 2, 3, 4, 5}
    for _, g in fo.groupby("applied"):
        c = g.fold.value_counts()
        assert c.max() - c.min() <= 1
    gf = S.group_folds(pairs).toPandas()
    assert len(gf) == len(df) and gf.groupby("u_id").fold.nunique().max() == 1
    sizes = gf.fold.value_counts()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= gf.groupby("u_id").size().max()
    w = S.class_weights(pairs).first()
    assert w.pos_weight == pytest.approx(w.negatives / w.positives)


def test_sample_rows(spark, window):
    edges, _ = window
    a = S.sample_rows(edges, 300, 42, ["board_idx", "u_id"]).toPandas()
    b = S.sample_rows(edges.repartition(7), 300, 42, ["board_idx", "u_id"]).toPandas()
    assert len(a) == 300 and not a.duplicated().any()
    assert sorted(map(tuple, a.values.tolist())) == sorted(map(tuple, b.values.tolist()))


def test_ranking_primitives(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("v"))
    idx = dense_row_index(df, ["k"]).toPandas()
    assert sorted(idx["index"]) == list(range(5000))
    assert (idx.sort_values("k")["index"].values == range(5000)).all()
    cum = running_totals(df, ["k"], ["v"], descending=True, index_col="i").toPandas().sort_values("k", ascending=False)
    assert (cum["cum_v"].values == cum["v"].cumsum().values).all()
    assert (cum["i"].values == range(5000)).all()


def test_rank_within_matches_window_with_a_hot_group(spark):
    from pyspark.sql import Window
    from medmatch.operators.ranking import rank_within
    # one group holds 40% of the rows; the others are small, and one has a single row
    rows = [("hot", i, (i * 7919) % 1000) for i in range(400)]
    rows += [(f"g{i % 37}", i, (i * 104729) % 997) for i in range(400, 999)] + [("lone", 5, 1)]
    df = spark.createDataFrame(rows, "g string, id long, v long").repartition(6)
    got = rank_within(df, "g", ["v", "id"], "r").toPandas()
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")) - 1).toPandas()
    key = ["g", "id"]
    assert got.sort_values(key).r.tolist() == want.sort_values(key).r.tolist()
    assert len(got) == len(rows)


def test_rank_within_buckets_matches_window_with_a_hot_group(spark):
    from pyspark.sql import Window
    from medmatch.operators.ranking import rank_within_buckets
    # one group holds 40% of the rows and spans many blocks of 16
    rows = [("hot", i, (i * 7919) % 1000) for i in range(400)]
    rows += [(f"g{i % 37}", i, (i * 104729) % 997) for i in range(400, 999)] + [("lone", 5, 1)]
    df = spark.createDataFrame(rows, "g string, id long, v long").repartition(6)
    got = rank_within_buckets(df, "g", ["v", "id"], F.floor(F.col("v") / 16), "r").toPandas()
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")) - 1).toPandas()
    key = ["g", "id"]
    assert got.sort_values(key).r.tolist() == want.sort_values(key).r.tolist()
    assert len(got) == len(rows)


def test_global_index_and_running_totals_match_brute_force(spark):
    # enough rows per input partition that range bounds come from a sample
    df = spark.range(0, 6000).select((F.col("id") % 2).alias("l"), F.xxhash64("id").alias("h"), "id",
                                     (F.col("id") % 5).alias("v")).repartition(4)
    ix = dense_row_index(df, ["l", "h", "id"], "idx", partitions=8).toPandas()
    want = ix.sort_values(["l", "h", "id"]).reset_index(drop=True)
    assert want.idx.tolist() == list(range(6000))
    rt = running_totals(df, ["h", "id"], ["v"], descending=True, partitions=8, index_col="pos").toPandas()
    rt = rt.sort_values(["h", "id"], ascending=False).reset_index(drop=True)
    assert rt.pos.tolist() == list(range(6000))
    assert rt.cum_v.tolist() == rt.v.cumsum().tolist()


def test_draws_are_made_once_and_by_many_tasks(spark, monkeypatch):
    jobs = spark.range(1_000).select(F.col("id").alias("board_idx"))
    pos = spark.range(300).select(F.concat(F.lit("u"), F.col("id") % 60).alias("u_id"), F.col("id").alias("board_idx"))
    stored = []
    monkeypatch.setattr(S, "cut_lineage", lambda df: stored.append(df) or df)
    assert S.negative_sampling(pos, jobs, 3, 42).count() == 900
    assert len(stored) == 1
    assert stored[0].select(F.spark_partition_id()).distinct().count() > 4
