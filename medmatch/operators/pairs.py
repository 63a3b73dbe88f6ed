"""Applicant–posting pair features.

Each feature is a join of an edge table with one small per-user or
per-posting table, so the per-entity work (parsing vectors, folding
specialties, parsing requirements) is done once per entity, not per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.career import career_fit, career_requirement
from ..functions.common import strip_ws
from ..functions.geo import whole_km
from ..functions.specialty import fold_specialty, specialty_set
from ..functions.vectors import dot, parse_vector, unit_vector
from .codes import CODE_NAMES_CTE, code_names, domain
from .users import BAND_SQL, CAREER_MONTHS_BODY, EDGES_CTE, STRIP

_WHOLE_INT = r"^[+-]?[0-9]+$"


def application_edges(applied: DataFrame, list_col: str = "board_idx") -> DataFrame:
    """Expand pipe-joined applied lists into distinct (u_id, board_idx) integer edges.

    Pieces are trimmed; anything but a whole integer ('x', '4.0') is skipped.
    """
    pieces = F.explode(F.split(F.col(list_col), r"\|")).alias("piece")
    df = applied.select("u_id", pieces).select("u_id", strip_ws("piece").alias("piece"))
    return (df.filter(F.regexp_like("piece", F.lit(_WHOLE_INT)))
            .select("u_id", F.col("piece").try_cast("bigint").alias("board_idx"))
            .filter(F.col("board_idx").isNotNull()).distinct())


def career_requirements(postings: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Per posting: requirement text and its (min, max, irrelevant) reading."""
    names = domain(code_names(code_dict), "RECRUIT_CAREER_RANGE_JOB", "career_type", "career_req_desc")
    df = postings.select("board_idx", "career_type").join(names, "career_type", "left")
    req = career_requirement("career_req_desc")
    return df.select("board_idx", "career_req_desc",
                     req["min"].alias("job_min_career_years"), req["max"].alias("job_max_career_years"),
                     req["irrelevant"].alias("job_is_career_irrelevant"))


def specialty_match(edges: DataFrame, user_specialty: DataFrame, posting_specialties: DataFrame) -> DataFrame:
    """1 when the applicant's folded specialty is among the posting's folded set.

    Only edges whose user has a specialty and whose posting has a non-empty set.
    """
    users = user_specialty.select("u_id", fold_specialty("specialty").alias("spec")).filter(
        F.col("spec").isNotNull())
    jobs = (posting_specialties.select("board_idx", specialty_set("specialties").alias("spec_set"))
            .filter(F.size("spec_set") > 0))
    df = edges.join(users, "u_id").join(jobs, "board_idx")
    return df.select("board_idx", "u_id",
                     F.array_contains("spec_set", F.col("spec")).cast("int").alias("spec_match"))


def pair_career_fit(edges: DataFrame, user_years: DataFrame, requirements: DataFrame) -> DataFrame:
    """Career fit per edge: match flag, gap in years and irrelevant flag (c = 0 without years)."""
    df = (edges.join(user_years.select("u_id", "career_years"), "u_id", "left")
          .join(requirements, "board_idx", "left")
          .withColumn("career_years", F.coalesce(F.col("career_years"), F.lit(0)).cast("int")))
    fit = career_fit("career_years", "job_min_career_years", "job_max_career_years",
                     "job_is_career_irrelevant")
    return df.select("board_idx", "u_id", "career_years", fit["career_match"].alias("career_match"),
                     fit["career_gap"].alias("career_gap"),
                     fit["is_career_irrelevant"].alias("is_career_irrelevant"))


def pair_distances(pairs: DataFrame, user_points: DataFrame, job_points: DataFrame) -> DataFrame:
    """Whole km from home and office to the employer per pair (null when a point is missing).

    ``user_points``: u_id, home_lat, home_lon, office_lat, office_lon.
    ``job_points``: board_idx, org_lat, org_lon.
    """
    df = pairs.join(user_points, "u_id", "left").join(job_points, "board_idx", "left")
    return df.select(
        *pairs.columns,
        whole_km("home_lat", "home_lon", "org_lat", "org_lon").alias("distance_home"),
        whole_km("office_lat", "office_lon", "org_lat", "org_lon").alias("distance_office"))


def unit_vectors(df: DataFrame, key: str, json_col: str, out: str = "vec") -> DataFrame:
    """Parse JSON embeddings and scale to unit length once per entity."""
    return df.select(key, unit_vector(parse_vector(json_col)).alias(out))


def pair_similarity(pairs: DataFrame, user_vecs: DataFrame, job_vecs: DataFrame) -> DataFrame:
    """Cosine similarity per pair from unit vectors; null if one is missing or lengths differ.

    ``user_vecs``: u_id, user_vec; ``job_vecs``: board_idx, job_vec (both unit length).
    """
    df = pairs.join(user_vecs, "u_id", "left").join(job_vecs, "board_idx", "left")
    return df.select(*pairs.columns, dot("user_vec", "job_vec").alias("similarity"))


def unapplied_candidates(edges: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per applicant: eligible postings applied to, and eligible postings not applied to."""
    n = eligible.select("board_idx").distinct().count()
    applied = (edges.join(eligible.select("board_idx").distinct(), "board_idx", "left_semi")
               .groupBy("u_id").agg(F.countDistinct("board_idx").alias("applied")))
    users = edges.select("u_id").distinct()
    return (users.join(applied, "u_id", "left")
            .select("u_id", F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"))
            .withColumn("unapplied", (F.lit(n) - F.col("applied")).cast("bigint")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default window and as-of month.

APPLICATION_EDGES_SQL = f"WITH {EDGES_CTE} SELECT u_id, board_idx FROM edges"
DENSE_ROW_INDEX_SQL = f"""WITH {EDGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY u_id, board_idx) - 1 AS BIGINT) AS index, u_id, board_idx FROM edges"""
UNAPPLIED_CANDIDATES_SQL = f"""WITH {EDGES_CTE}
SELECT u_id, count(*) AS applied, (SELECT count(*) FROM online) - count(*) AS unapplied FROM edges GROUP BY u_id"""
_REQ = "regexp_replace(d, '\\s+', '', 'g')"
CAREER_REQUIREMENT_CASE = f"""
CASE WHEN {_REQ} IS NULL OR {_REQ} = '' OR contains({_REQ}, '무관') THEN {{null}}
     WHEN contains({_REQ}, '신입') THEN {{new}}
     WHEN regexp_matches({_REQ}, '^[0-9]+[~\\-∼][0-9]+년$') THEN {{range}}
     WHEN regexp_matches({_REQ}, '^[0-9]+년이상$') THEN {{least}}
     WHEN regexp_matches({_REQ}, '^[0-9]+년$') THEN {{exact}}
     ELSE {{null}} END"""
_N1 = f"CAST(regexp_extract({_REQ}, '^([0-9]+)', 1) AS INTEGER)"
_N2 = f"CAST(regexp_extract({_REQ}, '^[0-9]+[~\\-∼]([0-9]+)', 1) AS INTEGER)"
REQ_MIN = CAREER_REQUIREMENT_CASE.format(null="NULL", new="0", range=_N1, least=_N1, exact=_N1)
REQ_MAX = CAREER_REQUIREMENT_CASE.format(null="NULL", new="1", range=_N2, least="NULL", exact=_N1)
REQ_IRR = CAREER_REQUIREMENT_CASE.format(null="1", new="0", range="0", least="0", exact="0")
REQUIREMENTS_CTE = f"""req AS (
  SELECT board_idx, d AS career_req_desc, CAST({REQ_MIN} AS INTEGER) AS job_min_career_years,
         CAST({REQ_MAX} AS INTEGER) AS job_max_career_years, CAST({REQ_IRR} AS INTEGER) AS job_is_career_irrelevant
  FROM (SELECT p.board_idx, n.code_name AS d FROM postings p
        LEFT JOIN code_names n ON n.kbn = 'RECRUIT_CAREER_RANGE_JOB' AND n.code = p.career_type))"""
CAREER_REQUIREMENTS_SQL = f"WITH {CODE_NAMES_CTE}, {REQUIREMENTS_CTE} SELECT * FROM req"
PAIR_CAREER_FIT_SQL = f"""
WITH {EDGES_CTE}, {CODE_NAMES_CTE}, {REQUIREMENTS_CTE},
years AS (
  SELECT u_id, CASE
    WHEN regexp_matches(b, '^[0-9]+[~\\-∼][0-9]+년$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
    WHEN regexp_matches(b, '^[0-9]+년이상$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
    WHEN regexp_matches(b, '^[0-9]+년미만$') THEN greatest(CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER) - 1, 0)
    WHEN regexp_matches(b, '^[0-9]+년$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
    ELSE 0 END AS career_years
  FROM (SELECT u_id, regexp_replace({BAND_SQL}, '\\s+', '', 'g') AS b FROM ({CAREER_MONTHS_BODY}))),
j AS (SELECT e.board_idx, e.u_id, CAST(coalesce(y.career_years, 0) AS INTEGER) AS c, r.*
      FROM edges e LEFT JOIN years y USING (u_id) LEFT JOIN req r ON r.board_idx = e.board_idx)
SELECT j.board_idx, u_id, c AS career_years,
  CAST(CASE WHEN job_is_career_irrelevant = 1 OR job_min_career_years IS NULL THEN 1
       WHEN c < job_min_career_years THEN 0
       WHEN job_max_career_years IS NOT NULL AND c > job_max_career_years THEN 0 ELSE 1 END AS INTEGER) AS career_match,
  CAST(CASE WHEN job_is_career_irrelevant = 1 OR job_min_career_years IS NULL THEN 0
       WHEN c < job_min_career_years THEN job_min_career_years - c
       WHEN job_max_career_years IS NOT NULL AND c > job_max_career_years THEN c - job_max_career_years
       ELSE 0 END AS INTEGER) AS career_gap,
  CAST(CASE WHEN job_is_career_irrelevant = 1 OR job_min_career_years IS NULL THEN 1 ELSE 0 END AS INTEGER)
    AS is_career_irrelevant
FROM j
"""
_FOLD = "CASE WHEN contains({0}, '내과') THEN '내과' ELSE {0} END"
SPECIALTY_MATCH_SQL = f"""
WITH {EDGES_CTE}, {CODE_NAMES_CTE},
spec AS (
  SELECT pc.board_idx, string_agg(DISTINCT n.code_name, ', ' ORDER BY n.code_name) AS specialties
  FROM posting_codes pc JOIN code_names n ON n.kbn = 'SPC' AND n.code = pc.map_code
  WHERE pc.map_type = 'SPC' AND pc.board_idx IN (SELECT board_idx FROM online)
    AND n.code_name IS NOT NULL AND n.code_name <> ''
  GROUP BY pc.board_idx),
jobset AS (
  SELECT board_idx, list_distinct(list_transform(list_filter(
           list_transform(string_split(specialties, ','), lambda x: {STRIP.format('x')}), lambda x: x <> ''),
           lambda x: {_FOLD.format('x')})) AS s
  FROM spec),
look AS (
  SELECT u_id, major_specialty, detail_specialty FROM (
    SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY major_specialty ASC NULLS LAST,
                                                             detail_specialty ASC NULLS LAST) AS rn
    FROM user_specialties WHERE u_id IN (SELECT u_id FROM edges)) WHERE rn = 1),
us AS (
  SELECT u_id, CASE WHEN {STRIP.format('major_specialty')} = '내과' AND {STRIP.format('detail_specialty')} <> ''
                     AND {STRIP.format('detail_specialty')} <> '세부분과없음' THEN {STRIP.format('detail_specialty')}
                ELSE nullif({STRIP.format('major_specialty')}, '') END AS sp
  FROM look)
SELECT e.board_idx, e.u_id, CAST(list_contains(j.s, {_FOLD.format('us.sp')}) AS INTEGER) AS spec_match
FROM edges e JOIN us ON us.u_id = e.u_id JOIN jobset j ON j.board_idx = e.board_idx
WHERE us.sp IS NOT NULL AND len(j.s) > 0
"""
