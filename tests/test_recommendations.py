"""Shortlists, feature drift, pay quantiles, labelled pairs and the checked extract, against plain computations on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from medmatch.config import PipelineConfig
from medmatch.operators import drift
from medmatch.operators.pay import pay_quantiles
from medmatch.operators.postings import MissingSpecialtiesError
from medmatch.plans import extract, views
from medmatch.session import scratch_path
from medmatch.sources.tables import SCHEMAS


def test_drift_equals_the_largest_gap_between_two_distributions(spark):
    rng = np.random.default_rng(1)
    train = [(float(v), None if v > 6 else float(v), 1.0) for v in rng.integers(0, 9, 80)]
    test = [(float(v), None, 1.0) for v in rng.integers(2, 12, 30)]
    schema = "x double, y double, z double"
    found = {r.feature: r for r in drift.feature_drift(spark.createDataFrame(train, schema), spark.createDataFrame(test, schema), ["x", "y", "z"]).collect()}
    a, b = np.array([r[0] for r in train]), np.array([r[0] for r in test])
    assert found["x"].ks == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in {*a, *b}))
    assert (found["x"].train_pairs, found["x"].test_pairs, found["x"].test_mean) == (80, 30, pytest.approx(b.mean()))
    assert found["y"].test_mean is None and found["y"].ks is None and found["y"].test_pairs == 30 and found["z"].ks == 0
    back = drift.feature_drift(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema), ["x"]).first()
    assert back.ks == pytest.approx(found["x"].ks)
    empty = drift.feature_drift(spark.createDataFrame([], schema), spark.createDataFrame(test, schema), ["x"]).first()
    assert (empty.train_pairs, empty.train_mean, empty.ks) == (0, None, None)


def test_pay_quantiles_are_linear_between_neighbours(spark):
    rng = random.Random(9)
    groups = {"a": [10, 20, 40, 80], "b": [5], None: [rng.randint(1, 9) for _ in range(40)]}
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    found = pay_quantiles(spark.createDataFrame(rows, "zone string, pay double"), ["zone"], "pay", {"p25": .25, "p50": .5, "p90": .9})
    assert {r.zone: (r.postings, r.p25, r.p50, r.p90) for r in found.collect()} == {
        k: (len(v), *[pytest.approx(float(np.quantile(v, q))) for q in (.25, .5, .9)]) for k, v in groups.items()}


def test_features_of_a_hand_made_pair(spark):
    users = spark.createDataFrame([("u1", "순환기내과", 37.5, 127.0, 35.1, 129.0, 2, "1|2|x", [3.0, 4.0]),
                                   ("u2", None, 37.5, 127.0, 35.1, 129.0, 2, "1", [1.0, 0.0])],
                                  "u_id string, specialty string, home_lat double, home_lon double, office_lat double, office_lon double, "
                                  "career_years int, board_idx string, embedding array<double>")
    jobs = spark.createDataFrame([(1, "소화기내과, 외과", 900.0, 37.5, 127.0, [4.0, 3.0], 5, None, 0), (2, "외과", None, 37.5, 127.0, [1.0, 0.0], 5, None, 0),
                                  (3, "외과", 800.0, 37.5, 127.0, [0.0, 2.0], 1, 3, 0)],
                                 "board_idx long, specialties string, pay double, org_lat double, org_lon double, embedding array<double>, "
                                 "job_min_career_years int, job_max_career_years int, job_is_career_irrelevant int")
    found = {r.board_id: r for r in views.training_pairs(users, jobs, PipelineConfig(negative_ratio=3)).collect()}
    assert set(found) == {1, 3} and {r.doctor_id for r in found.values()} == {"u1"}
    one, three = found[1], found[3]
    assert (one.applied, one.spec_match, one.distance_home, one.career_match, one.career_gap, one.is_career_irrelevant) == (1, 1, 0, 0, 3, 0)
    assert one.distance_office == three.distance_office == 321 and one.similarity == pytest.approx(0.96)
    assert (three.applied, three.spec_match, three.career_match, three.career_gap) == (0, 0, 1, 0) and three.similarity == pytest.approx(0.8)


class MadeUpSources:
    """One employer, one posting with a specialty and one without."""

    def __init__(self, spark, specialties):
        day = dt.date(2025, 1, 1)
        posting = {"u_id": "h1", "title": "t", "content": "c", "pay_type": 5, "pay": 900, "start_date": day, "end_date": day, "approval_flag": "Y",
                   "display_flag": "Y", "del_flag": "N", "apply_type": "MG"}
        tables = {"postings": [{**posting, "board_idx": i} for i in (1, 2)], "companies": [{"u_id": "h1"}],
                  "code_dict": [{"kbn": "SPC", "code": "A", "code_name": "외과"}],
                  "posting_codes": [{"board_idx": i, "map_type": "SPC", "map_code": "A"} for i in specialties]}
        for name, rows in tables.items():
            schema = SCHEMAS[name]
            setattr(self, name, spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema))


def test_an_extract_without_specialties_fails_and_keeps_the_last_one(spark):
    out = scratch_path(spark, "test-extract")
    whole = extract.write_raw_postings(MadeUpSources(spark, [1, 2]), out)
    assert [r.specialties for r in whole.collect()] == ["외과", "외과"]
    with pytest.raises(MissingSpecialtiesError, match=r"1 postings .*\[2\]"):
        extract.write_raw_postings(MadeUpSources(spark, [1]), out)
    assert spark.read.parquet(f"{out}/window=2024-09-01_2025-08-31").filter("specialties is null").count() == 0
    again = extract.write_raw_postings(MadeUpSources(spark, [1]), out, strict=False)
    assert again.count() == 2 and again.filter("specialties is null").count() == 1
