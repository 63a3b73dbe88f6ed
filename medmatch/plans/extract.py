"""Extraction jobs: the raw posting and applicant tables for one window.

These are the first stage of the pipeline. Each builds one lazy plan; the
``write_*`` functions validate and store it, replacing any earlier output of
the same window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, PipelineConfig
from ..operators import postings as P
from ..operators import users as U
from ..functions.common import strip_ws
from ..session import cut_lineage
from ..sources.io import conform_table, csv_scan
from ..sources.tables import Sources

log = logging.getLogger(__name__)


def window_edges(src: Sources, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Distinct applicant–posting edges into the window's active online postings."""
    kept = P.online_postings(src.postings, cfg.window_start, cfg.window_end)
    return U.posting_applications(src.applications, kept)


def raw_postings(src: Sources, cfg: PipelineConfig = DEFAULT, clean_content: bool = True) -> DataFrame:
    """The window's active online postings, decoded."""
    return P.job_features(P.online_rows(src.postings, cfg.window_start, cfg.window_end), src.posting_codes,
                          src.code_dict, src.companies, clean_content)


def raw_users(src: Sources, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """The window's applicants; their applications are found once and stored, as every part of the table needs them."""
    return U.user_features(cut_lineage(window_edges(src, cfg)), src.resumes, src.resume_careers, src.resume_codes,
                           src.preferences, src.user_details, src.user_specialties, src.code_dict,
                           cfg.as_of)


def window_label(cfg: PipelineConfig) -> str:
    return f"{cfg.window_start}_{cfg.window_end}"


def write_raw_postings(src: Sources, out: str, cfg: PipelineConfig = DEFAULT,
                       strict: bool = True) -> DataFrame:
    """Write the raw posting table as ``out/window=<start>_<end>`` and check it on the way.

    Postings without a specialty are counted while the table is written, so
    the check takes no pass of its own. With ``strict`` the run then fails with
    their number and up to 10 ids; the table of an earlier run stays in place,
    as a new one only replaces it after the check.
    """
    found = Observation("specialties")
    lacking = F.coalesce(strip_ws("specialties") == "", F.lit(True))
    table = raw_postings(src, cfg).observe(found, F.count_if(lacking).alias("n"))
    draft = cut_lineage(table)
    if found.get["n"]:
        ids = [r.board_idx for r in draft.filter(lacking).orderBy("board_idx").limit(10).collect()]
        message = f"{found.get['n']} postings have no specialty, e.g. {ids}"
        if strict:
            raise P.MissingSpecialtiesError(message)
        log.warning(message)
    path = f"{out.rstrip('/')}/window={window_label(cfg)}"
    draft.write.mode("overwrite").parquet(path)
    return draft.sparkSession.read.parquet(path)


def write_raw_users(src: Sources, out: str, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Write the raw applicant table for the window; an empty window writes an empty table.

    A failing source read fails the job before the write starts, so no
    partial extract is ever left behind (the overwrite commits atomically per job).
    """
    table = raw_users(src, cfg)
    path = f"{out.rstrip('/')}/window={window_label(cfg)}"
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


# The raw posting table as a stage table: its columns, in order, with their types.
POSTING_STAGE_SCHEMA = T.StructType(
    [T.StructField("board_idx", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("specialties", "apply_methods", "pay_view", "pay_type_name")]
    + [T.StructField(c, T.LongType()) for c in ("pay_day", "pay_month", "pay_year")]
    + [T.StructField(c, T.StringType()) for c in ("incentive_status", "organization_name", "org_type_name",
                                                   "region", "address")]
    + [T.StructField(c, T.DateType()) for c in ("start_date", "end_date", "expire_date")]
    + [T.StructField(c, T.StringType()) for c in ("career_req_desc", "invite_type_desc",
                                                   "reason_for_recruitment", "title", "content")])
# A posting stage table is unusable without these.
REQUIRED_POSTING_COLUMNS = ["board_idx", "specialties"]


def read_posting_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV posting stage table (every value text) back into the stage schema.

    Columns are matched by header name in any case, pay is cast back to
    integers and dates to dates (unparsable values become null), columns the
    file lacks are added as null and extra ones are dropped.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in POSTING_STAGE_SCHEMA.fields])
    header = spark.read.option("header", True).csv(path).columns
    raw = csv_scan(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header])) \
        if header else csv_scan(spark, path, text)
    return conform_table(raw, POSTING_STAGE_SCHEMA, REQUIRED_POSTING_COLUMNS)
