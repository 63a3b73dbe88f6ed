"""Applicant extraction: edges, résumés, wishes, preferences, careers and specialties.

The ``*_SQL`` constants state the same results in DuckDB SQL over the source
tables (default window and as-of month); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.career import career_band, career_years_from_label, span_months
from ..functions.common import clean_str, flag_is, join_sorted_distinct, null_if_empty
from ..functions.specialty import user_specialty as specialty_expr
from ..functions.text import html_to_text
from ..sources.io import pick_columns
from .broadcast import small_side
from .codes import CODE_NAMES_CTE, code_names
from .postings import ONLINE_CTE

# Résumé wish types and the dictionary domains their codes come from.
WISH_DOMAINS = {"IVT": ["IVT"], "SPC": ["SPC"], "LOC": ["ZON", "SGG"]}
WISH_COLUMNS = {"IVT": "hope_invite_types", "SPC": "hope_specialties", "LOC": "hope_region"}

# Preference list columns, the dictionary domain of their codes, and the output list.
PREFERENCE_ROLES = [
    ("ivt_code", "IVT", "match_invite_types"),
    ("spc_code", "SPC", "match_specialties"),
    ("loc_code", "ZON", "match_loc_zone_names"),
    ("city_code", "SGG", "match_loc_city_names"),
    ("org_code", "RECRUIT_ORG_TYPE_SEARCH", "match_organization_types"),
]


def posting_applications(applications: DataFrame, kept: DataFrame) -> DataFrame:
    """Distinct (board_idx, u_id) edges into kept postings; u_id compared exactly.

    The kept-posting side is small relative to the application log, so it is
    broadcast after a size check; the distinct then pre-aggregates map-side.
    """
    ids = small_side(kept.select("board_idx"))
    return (applications.filter(F.col("u_id").isNotNull())
            .join(ids, "board_idx", "left_semi")
            .select("board_idx", "u_id").distinct())


def applicants(edges: DataFrame) -> DataFrame:
    return edges.select("u_id").distinct()


def default_resumes(resumes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Résumés flagged exactly 'Y' as default, optionally limited to some users."""
    df = resumes.filter(flag_is("default_flag", "Y"))
    if users is not None:
        df = df.join(users.select("u_id"), "u_id", "left_semi")
    return df


def first_default_resume(resumes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One default résumé per user: the smallest resume_idx."""
    df = default_resumes(resumes, users)
    row = F.min_by(F.struct(*[c for c in df.columns if c != "u_id"]), F.col("resume_idx"))
    return df.groupBy("u_id").agg(row.alias("r")).select("u_id", "r.*")


def career_months(resumes: DataFrame, resume_careers: DataFrame, as_of: str) -> DataFrame:
    """Total career months per user over the spans of default résumés.

    Open spans end at ``as_of`` ('yyyy-MM'); reversed spans subtract, repeated
    and overlapping spans count each time, unparseable spans add nothing.
    """
    owners = default_resumes(resumes).select("resume_idx", "u_id")
    spans = resume_careers.select("resume_idx", span_months("from_date", "to_date", as_of).alias("m"))
    return (owners.join(spans, "resume_idx", "left")
            .groupBy("u_id").agg(F.sum("m").cast("bigint").alias("total_months")))


def career_bands(months: DataFrame) -> DataFrame:
    """Eight Korean band labels over career months."""
    return months.select("u_id", "total_months", career_band("total_months").alias("career_band"))


def career_years(bands: DataFrame) -> DataFrame:
    """Whole career years from the band label."""
    return bands.select("u_id", career_years_from_label("career_band").cast("int").alias("career_years"))


def _wish_names(code_dict: DataFrame) -> DataFrame:
    rows = [(t, k) for t, ks in WISH_DOMAINS.items() for k in ks]
    names = code_names(code_dict)
    domains = names.sparkSession.createDataFrame(rows, "map_type string, kbn string")
    return F.broadcast(names.join(F.broadcast(domains), "kbn")
                       .select("map_type", F.col("code").alias("map_code"), F.col("code_name")))


def resume_wishes(resumes: DataFrame, resume_codes: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Per user with a default résumé: distinct wished invite types, specialties and regions."""
    owners = default_resumes(resumes).select("resume_idx", "u_id")
    named = (resume_codes.join(_wish_names(code_dict), ["map_type", "map_code"])
             .filter(F.col("code_name").isNotNull())
             .select("resume_idx", "map_type", "code_name"))
    wishes = owners.join(named, "resume_idx", "left")
    aggs = [join_sorted_distinct(F.collect_set(F.when(F.col("map_type") == t, F.col("code_name"))))
            .alias(out) for t, out in WISH_COLUMNS.items()]
    return wishes.groupBy("u_id").agg(*aggs)


def preference_code_join(preferences: DataFrame, code_dict: DataFrame) -> DataFrame:
    """One row per (user, list role, matching entry): the entry's code name.

    Lists split on ',' without removing spaces, so ' B' never matches 'B'.
    The five OR-ed list conditions become one equi join on (domain, code).
    """
    stack = F.explode(F.array(*[
        F.struct(F.lit(col).alias("role"), F.lit(kbn).alias("kbn"), F.col(col).alias("list"))
        for col, kbn, _ in PREFERENCE_ROLES]))
    entries = (preferences.select("u_id", stack.alias("e"))
               .filter(F.col("e.list").isNotNull())
               .select("u_id", "e.role", "e.kbn", F.explode(F.split("e.list", ",")).alias("code")))
    return entries.join(code_names(code_dict), ["kbn", "code"]).select("u_id", "role", "code", "code_name")


def matching_preferences(preferences: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Per user in preferences: five sorted distinct lists of preferred names."""
    joined = preference_code_join(preferences, code_dict)
    aggs = [join_sorted_distinct(F.collect_set(F.when(F.col("role") == col, F.col("code_name"))))
            .alias(out) for col, _, out in PREFERENCE_ROLES]
    lists = joined.groupBy("u_id").agg(*aggs)
    return preferences.select("u_id").distinct().join(lists, "u_id", "left")


def applied_lists(edges: DataFrame) -> DataFrame:
    """Per applicant, distinct applied posting ids in numeric order, pipe-joined."""
    ids = F.array_sort(F.collect_set("board_idx"))
    return edges.groupBy("u_id").agg(F.array_join(F.transform(ids, lambda x: x.cast("string")), "|")
                                     .alias("board_idx"))


def specialty_lookup(user_specialties: DataFrame, users: DataFrame) -> DataFrame:
    """One (major, detail) per applicant: the smallest pair, nulls last."""
    key = F.struct(F.col("major_specialty").isNull(), F.col("major_specialty"),
                   F.col("detail_specialty").isNull(), F.col("detail_specialty"))
    pick = F.min_by(F.struct("major_specialty", "detail_specialty"), key)
    return (user_specialties.join(users.select("u_id"), "u_id", "left_semi")
            .groupBy("u_id").agg(pick.alias("s")).select("u_id", "s.*"))


def user_specialty(user_specialties: DataFrame) -> DataFrame:
    """Working specialty per specialty row: internal-medicine detail, else the major."""
    return user_specialties.select("u_id", "major_specialty", "detail_specialty",
                                   specialty_expr("major_specialty", "detail_specialty").alias("specialty"))


def user_addresses(resumes: DataFrame, user_details: DataFrame) -> DataFrame:
    """Home (résumé address, else profile home) and office address per user with a default résumé."""
    first = first_default_resume(resumes).select("u_id", "address")
    detail = (user_details.groupBy("u_id")
              .agg(F.min(F.struct("u_home_addr", "u_office_addr")).alias("d"))
              .select("u_id", "d.*"))
    df = first.join(detail, "u_id", "left")
    return df.select("u_id", F.coalesce(clean_str("address"), clean_str("u_home_addr")).alias("home_addr"),
                     clean_str("u_office_addr").alias("office_addr"))


def resume_text(resumes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Cleaned title and body of each user's first default résumé, joined by a blank line."""
    first = first_default_resume(resumes.select("resume_idx", "u_id", "default_flag", "title", "content"),
                                 users)
    parts = F.array(clean_str(html_to_text("title")), clean_str(html_to_text("content")))
    text = F.array_join(F.filter(parts, lambda x: x.isNotNull()), "\n\n")
    return first.select("u_id", null_if_empty(text).alias("resume_text"))


def resume_content_scan(resumes: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Title and body of the applicants' default résumés, whichever of the two the source has.

    The text columns are found in any case; one the source lacks comes back
    null, so the résumé text step runs on any source version.
    """
    picked = pick_columns(resumes, ["resume_idx", "u_id", "default_flag", "title", "content"])
    return default_resumes(picked, users).select("resume_idx", "u_id", "title", "content")


def union_extracts(*parts: DataFrame) -> DataFrame:
    """Append partial extracts by column name; absent columns become null."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


USER_FEATURE_COLUMNS = [
    "u_id", "major_specialty", "detail_specialty", "r_address", "u_home_addr", "u_office_addr",
    "hope_invite_types", "hope_specialties", "hope_region", "match_invite_types", "match_specialties",
    "match_loc_zone_names", "match_loc_city_names", "match_organization_types", "career_years",
    "resume_text", "board_idx",
]


def user_features(edges: DataFrame, resumes: DataFrame, resume_careers: DataFrame,
                  resume_codes: DataFrame, preferences: DataFrame, user_details: DataFrame,
                  user_specialties: DataFrame, code_dict: DataFrame, as_of: str) -> DataFrame:
    """The raw applicant table: one row per applicant of the window's edges.

    Profile parts (addresses, wishes, preferences, career) hang off the user's
    default résumé; an applicant without one keeps a row with those empty and
    the band '경력 없음'.
    """
    users = applicants(edges)
    first = first_default_resume(resumes.select("resume_idx", "u_id", "default_flag", "address"), users)
    has_resume = first.select("u_id", F.col("address").alias("r_address"))
    details = user_details.join(users, "u_id", "left_semi").groupBy("u_id").agg(
        F.min(F.struct("u_home_addr", "u_office_addr")).alias("d")).select("u_id", "d.*")
    profile = (has_resume
               .join(details, "u_id", "left")
               .join(resume_wishes(resumes.join(users, "u_id", "left_semi"), resume_codes, code_dict),
                     "u_id", "left")
               .join(matching_preferences(preferences.join(users, "u_id", "left_semi"), code_dict),
                     "u_id", "left")
               .join(career_months(resumes.join(users, "u_id", "left_semi"), resume_careers, as_of),
                     "u_id", "left"))
    df = (users
          .join(specialty_lookup(user_specialties, users), "u_id", "left")
          .join(profile, "u_id", "left")
          .join(resume_text(resumes, users), "u_id", "left")
          .join(applied_lists(edges), "u_id", "left"))
    return df.withColumn("career_years", career_band("total_months")).select(*USER_FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), default window 2024-09-01..2025-08-31, as_of 2025-08.

EDGES_CTE = f"""{ONLINE_CTE},
edges AS (SELECT DISTINCT board_idx, u_id FROM applications
          WHERE u_id IS NOT NULL AND board_idx IN (SELECT board_idx FROM online))"""
POSTING_APPLICATIONS_SQL = f"WITH {EDGES_CTE} SELECT board_idx, u_id FROM edges"
DEFAULT_RESUMES_SQL = f"""WITH {EDGES_CTE}
SELECT resume_idx, u_id, address FROM resumes
WHERE default_flag = 'Y' AND u_id IN (SELECT u_id FROM edges)"""
RESUME_CONTENT_SCAN_SQL = f"""WITH {EDGES_CTE}
SELECT resume_idx, u_id, title, content FROM resumes
WHERE default_flag = 'Y' AND u_id IN (SELECT u_id FROM edges)"""
STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
MONTH_RE = "^[0-9]{4}\\.[0-9]{1,2}$"


def _month_sql(c: str) -> str:
    s = STRIP.format(c)
    return (f"CASE WHEN regexp_matches({s}, '{MONTH_RE}') "
            f"AND CAST(split_part({s}, '.', 2) AS INTEGER) BETWEEN 1 AND 12 "
            f"THEN CAST(split_part({s}, '.', 1) AS BIGINT) * 12 + CAST(split_part({s}, '.', 2) AS INTEGER) END")


CAREER_MONTHS_BODY = f"""
SELECT r.u_id, CAST(sum(
  (CASE WHEN rc.to_date IS NULL OR {STRIP.format('rc.to_date')} = '' THEN 2025 * 12 + 8
        ELSE {_month_sql('rc.to_date')} END) - ({_month_sql('rc.from_date')}) + 1) AS BIGINT) AS total_months
FROM resumes r LEFT JOIN resume_careers rc ON rc.resume_idx = r.resume_idx
WHERE r.default_flag = 'Y'
GROUP BY r.u_id
"""
CAREER_MONTHS_SQL = CAREER_MONTHS_BODY
BAND_SQL = """CASE WHEN total_months IS NULL THEN '경력 없음' WHEN total_months < 12 THEN '1년 미만'
  WHEN total_months < 36 THEN '1~2년' WHEN total_months < 60 THEN '3~4년' WHEN total_months < 84 THEN '5~6년'
  WHEN total_months < 108 THEN '7~8년' WHEN total_months < 120 THEN '9~10년' ELSE '10년 이상' END"""
CAREER_BANDS_SQL = f"SELECT u_id, total_months, {BAND_SQL} AS career_band FROM ({CAREER_MONTHS_BODY})"
CAREER_YEARS_SQL = f"""
SELECT u_id, CAST(CASE
  WHEN regexp_matches(b, '^[0-9]+[~\\-∼][0-9]+년$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
  WHEN regexp_matches(b, '^[0-9]+년이상$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
  WHEN regexp_matches(b, '^[0-9]+년미만$') THEN greatest(CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER) - 1, 0)
  WHEN regexp_matches(b, '^[0-9]+년$') THEN CAST(regexp_extract(b, '^([0-9]+)', 1) AS INTEGER)
  ELSE 0 END AS INTEGER) AS career_years
FROM (SELECT u_id, regexp_replace({BAND_SQL}, '\\s+', '', 'g') AS b FROM ({CAREER_MONTHS_BODY}))
"""
RESUME_WISHES_SQL = f"""
WITH {CODE_NAMES_CTE},
owners AS (SELECT resume_idx, u_id FROM resumes WHERE default_flag = 'Y'),
named AS (
  SELECT rc.resume_idx, rc.map_type, n.code_name FROM resume_codes rc JOIN code_names n ON n.code = rc.map_code
   AND ((rc.map_type = 'IVT' AND n.kbn = 'IVT') OR (rc.map_type = 'SPC' AND n.kbn = 'SPC')
        OR (rc.map_type = 'LOC' AND n.kbn IN ('ZON', 'SGG')))
  WHERE n.code_name IS NOT NULL)
SELECT o.u_id,
  string_agg(DISTINCT CASE WHEN map_type = 'IVT' THEN code_name END, ', ' ORDER BY CASE WHEN map_type = 'IVT' THEN code_name END) AS hope_invite_types,
  string_agg(DISTINCT CASE WHEN map_type = 'SPC' THEN code_name END, ', ' ORDER BY CASE WHEN map_type = 'SPC' THEN code_name END) AS hope_specialties,
  string_agg(DISTINCT CASE WHEN map_type = 'LOC' THEN code_name END, ', ' ORDER BY CASE WHEN map_type = 'LOC' THEN code_name END) AS hope_region
FROM owners o LEFT JOIN named USING (resume_idx)
GROUP BY o.u_id
"""
PREFERENCE_CODE_JOIN_BODY = """
SELECT p.u_id, r.role, p.code, n.code_name
FROM (SELECT u_id, 'ivt_code' AS role, unnest(string_split(ivt_code, ',')) AS code FROM preferences WHERE ivt_code IS NOT NULL
      UNION ALL SELECT u_id, 'spc_code', unnest(string_split(spc_code, ',')) FROM preferences WHERE spc_code IS NOT NULL
      UNION ALL SELECT u_id, 'loc_code', unnest(string_split(loc_code, ',')) FROM preferences WHERE loc_code IS NOT NULL
      UNION ALL SELECT u_id, 'city_code', unnest(string_split(city_code, ',')) FROM preferences WHERE city_code IS NOT NULL
      UNION ALL SELECT u_id, 'org_code', unnest(string_split(org_code, ',')) FROM preferences WHERE org_code IS NOT NULL) p
JOIN (VALUES ('ivt_code', 'IVT'), ('spc_code', 'SPC'), ('loc_code', 'ZON'), ('city_code', 'SGG'),
             ('org_code', 'RECRUIT_ORG_TYPE_SEARCH')) r(role, kbn) ON r.role = p.role
JOIN code_names n ON n.kbn = r.kbn AND n.code = p.code
"""
PREFERENCE_CODE_JOIN_SQL = f"WITH {CODE_NAMES_CTE} {PREFERENCE_CODE_JOIN_BODY}"


def _pref_agg(role: str, out: str) -> str:
    v = f"CASE WHEN role = '{role}' THEN code_name END"
    return f"string_agg(DISTINCT {v}, ', ' ORDER BY {v}) AS {out}"


MATCHING_PREFERENCES_SQL = f"""
WITH {CODE_NAMES_CTE}, j AS ({PREFERENCE_CODE_JOIN_BODY}),
l AS (SELECT u_id, {', '.join(_pref_agg(c, o) for c, _, o in PREFERENCE_ROLES)} FROM j GROUP BY u_id)
SELECT u.u_id, {', '.join('l.' + o for _, _, o in PREFERENCE_ROLES)}
FROM (SELECT DISTINCT u_id FROM preferences) u LEFT JOIN l USING (u_id)
"""
APPLIED_LISTS_SQL = f"""WITH {EDGES_CTE}
SELECT u_id, string_agg(CAST(board_idx AS VARCHAR), '|' ORDER BY board_idx) AS board_idx FROM edges GROUP BY u_id"""
SPECIALTY_LOOKUP_SQL = f"""WITH {EDGES_CTE}
SELECT u_id, major_specialty, detail_specialty FROM (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY major_specialty ASC NULLS LAST,
                                                           detail_specialty ASC NULLS LAST) AS rn
  FROM user_specialties WHERE u_id IN (SELECT u_id FROM edges)) WHERE rn = 1"""
USER_SPECIALTY_SQL = f"""
SELECT u_id, major_specialty, detail_specialty,
  CASE WHEN {STRIP.format('major_specialty')} = '내과' AND {STRIP.format('detail_specialty')} <> ''
            AND {STRIP.format('detail_specialty')} <> '세부분과없음' THEN {STRIP.format('detail_specialty')}
       ELSE nullif({STRIP.format('major_specialty')}, '') END AS specialty
FROM user_specialties"""
USER_ADDRESSES_SQL = f"""
WITH f AS (SELECT u_id, address FROM (
        SELECT u_id, address, row_number() OVER (PARTITION BY u_id ORDER BY resume_idx) rn
        FROM resumes WHERE default_flag = 'Y') WHERE rn = 1),
d AS (SELECT u_id, u_home_addr, u_office_addr FROM (
        SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY u_home_addr NULLS FIRST, u_office_addr NULLS FIRST) rn
        FROM user_details) WHERE rn = 1)
SELECT f.u_id, coalesce(nullif({STRIP.format('f.address')}, ''), nullif({STRIP.format('d.u_home_addr')}, '')) AS home_addr,
       nullif({STRIP.format('d.u_office_addr')}, '') AS office_addr
FROM f LEFT JOIN d USING (u_id)"""
DISTINCT_WORKLIST_SQL = f"""
SELECT DISTINCT a AS address FROM (
  SELECT {STRIP.format('hos_addr')} AS a FROM companies
  UNION ALL SELECT {STRIP.format('address')} FROM resumes WHERE default_flag = 'Y'
  UNION ALL SELECT {STRIP.format('u_home_addr')} FROM user_details
  UNION ALL SELECT {STRIP.format('u_office_addr')} FROM user_details)
WHERE a IS NOT NULL AND a <> ''"""
