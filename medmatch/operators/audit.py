"""Rows that the extracts' joins would lose, counted before an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import flag_is, strip_ws
from ..sources.tables import Sources

USER_TABLES = ["resumes", "user_details", "user_specialties", "preferences"]
# Each source column with the tables, or the domains of the code dictionary, whose keys it has to match.
JOINS = {
    "applications.board_idx": ["postings"],
    "applications.u_id": USER_TABLES,
    "postings.u_id": ["companies"],
    "posting_codes.map_code": ["SPC"],
    "companies.org_type": ["RECRUIT_ORG_TYPE_ALL"],
    "companies.hop_loc_code": ["ZON"],
    "companies.hop_city_code": ["SGG"],
    "postings.career_type": ["RECRUIT_CAREER_RANGE_JOB"],
    "postings.invite_type": ["RECRUIT_INVITE_TYPE_SEARCH"],
    "postings.rec_reason": ["RECRUIT_REC_REASON"],
}
DOMAINS = [target for targets in JOINS.values() for target in targets if target.isupper()]


def _loose(value) -> F.Column:
    return F.lower(strip_ws(value))


def _source_values(src: Sources) -> DataFrame:
    """(source, value, n): how often each value stands in each source column; every table is read once."""
    tables = {name: src.table(name) for name in dict.fromkeys(source.split(".")[0] for source in JOINS)}
    tables["posting_codes"] = tables["posting_codes"].filter(F.col("map_type") == "SPC")
    parts = None
    for name, table in tables.items():
        columns = [source for source in JOINS if source.startswith(f"{name}.")]
        values = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c.split(".")[1]).cast("string").alias("value")) for c in columns])
        part = table.select(F.explode(values).alias("v")).select("v.*")
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("source", "value").agg(F.count(F.lit(1)).alias("n"))


def _target_keys(src: Sources) -> DataFrame:
    """(target, key) of every table and code domain."""
    keys = src.code_dict.filter(F.col("kbn").isin(DOMAINS)).select(F.col("kbn").alias("target"), F.col("code").alias("key"))
    named = {"postings": (src.postings, "board_idx"), "companies": (src.companies, "u_id"),
             **{t: (src.table(t), "u_id") for t in USER_TABLES}, "resumes": (src.resumes.filter(flag_is("default_flag", "Y")), "u_id")}
    for target, (table, key) in named.items():
        keys = keys.unionByName(table.select(F.lit(target).alias("target"), F.col(key).cast("string").alias("key")))
    return keys.filter(F.col("key").isNotNull()).distinct()


def join_audit(src: Sources) -> DataFrame:
    """For each join, the source rows without a value, with an exact match, with one but for case and outer white space, and with none.

    Equal values are counted once before they are matched, so that a value in
    a third of all rows is a single row here.
    """
    joins = src.spark.createDataFrame([(s, t) for s, targets in JOINS.items() for t in targets], "source string, target string")
    keys = _target_keys(src)
    exact = keys.withColumnRenamed("key", "value").withColumn("exact", F.lit(True))
    loose = keys.select("target", _loose("key").alias("folded")).distinct().withColumn("loose", F.lit(True))
    matched = (_source_values(src).join(F.broadcast(joins), "source").withColumn("folded", _loose("value"))
               .join(exact, ["target", "value"], "left").join(loose, ["target", "folded"], "left"))
    kind = (F.when(F.col("value").isNull(), "n_null").when(F.col("exact"), "n_exact").when(F.col("loose"), "n_loose").otherwise("n_lost"))
    kinds = ["n_null", "n_exact", "n_loose", "n_lost"]
    counted = matched.withColumn("kind", kind).groupBy("source", "target").agg(
        F.sum("n").alias("n_rows"), *[F.sum(F.when(F.col("kind") == k, F.col("n"))).alias(k) for k in kinds])
    return joins.join(counted, ["source", "target"], "left").select(
        "source", "target", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", *kinds]])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): one statement for each join.

def _join_sql(source: str, target: str) -> str:
    table, column = source.split(".")
    rows = f"SELECT CAST({column} AS VARCHAR) AS v FROM {table}" + (" WHERE map_type = 'SPC'" if table == "posting_codes" else "")
    keys = (f"SELECT code AS k FROM code_dict WHERE kbn = '{target}'" if target in DOMAINS
            else f"SELECT CAST({column} AS VARCHAR) AS k FROM {target}" + (" WHERE default_flag = 'Y'" if target == "resumes" else ""))
    exact, loose = f"v IN (SELECT k FROM ({keys}) WHERE k IS NOT NULL)", f"lower(trim(v)) IN (SELECT lower(trim(k)) FROM ({keys}) WHERE k IS NOT NULL)"
    return f"""SELECT '{source}' AS source, '{target}' AS target, count(*) AS n_rows, count(*) FILTER (v IS NULL) AS n_null,
  count(*) FILTER ({exact}) AS n_exact, count(*) FILTER (NOT {exact} AND {loose}) AS n_loose, count(*) FILTER (NOT {loose}) AS n_lost FROM ({rows})"""


JOIN_AUDIT_SQL = " UNION ALL ".join(_join_sql(s, t) for s, targets in JOINS.items() for t in targets)
