"""Stage-table conforming: exact CSV round trip, column matching in any case, required columns."""

import pytest
from pyspark.sql import types as T

from medmatch.operators import users as U
from medmatch.plans import extract
from medmatch.plans import jobs
from medmatch.sources.io import conform_table, pick_columns
from medmatch.sources.tables import Sources

from .conftest import scale_dir


def _rows(df):
    return sorted(map(tuple, df.toPandas().astype(object).where(lambda d: d.notna(), None).values.tolist()),
                  key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_posting_stage_round_trip_is_exact(spark, scale):
    folder = scale_dir(scale)
    back = jobs.conform_table(spark, folder)
    original = extract.raw_postings(Sources(spark, folder))
    assert back.schema == extract.POSTING_STAGE_SCHEMA
    assert back.columns == original.columns
    # CSV cannot tell an empty string from a missing value: compare with both as null.
    norm = [c for c, t in original.dtypes if t == "string"]
    orig = original.na.replace("", None, subset=norm)
    assert _rows(back.na.replace("", None, subset=norm)) == _rows(orig)


def test_conform_casts_defaults_and_orders(spark):
    df = spark.createDataFrame([("7", " 120 ", "x", "extra"), ("8", "협의", None, "extra")],
                               "BOARD_IDX string, Pay_Month string, title string, junk string")
    schema = T.StructType([T.StructField("board_idx", T.LongType()), T.StructField("title", T.StringType()),
                           T.StructField("pay_month", T.LongType()), T.StructField("region", T.StringType())])
    out = conform_table(df, schema, ["board_idx"], {"region": "unknown"})
    assert out.schema.simpleString() == schema.simpleString()
    assert sorted(map(tuple, out.collect())) == [(7, "x", 120, "unknown"), (8, None, None, "unknown")]
    with pytest.raises(ValueError, match="specialties"):
        conform_table(df, schema, ["board_idx", "specialties"])


def test_resume_content_scan_any_case_and_missing(spark):
    # made-up résumés for the test
    upper = spark.createDataFrame([(1, "a", "Y", "T1"), (2, "a", "N", "T2"), (3, "b", "Y", None)],
                                  "RESUME_IDX long, U_ID string, DEFAULT_FLAG string, TITLE string")
    got = sorted(map(tuple, U.resume_content_scan(upper).collect()))
    assert got == [(1, "a", "T1", None), (3, "b", None, None)]
    users = spark.createDataFrame([("b",)], "u_id string")
    assert [tuple(r) for r in U.resume_content_scan(upper, users).collect()] == [(3, "b", None, None)]
    assert pick_columns(upper, ["title", "content"]).columns == ["title", "content"]
