"""Posting extraction: which postings count, and their decoded attributes.

Every operator takes the source DataFrames and explicit parameters; the
window is inclusive at both ends. The ``*_SQL`` constants state the same
results in DuckDB SQL over the source tables (default window), and the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.common import flag_is, join_sorted_distinct, strip_ws
from ..functions.pay import PAY_LABEL_DOMAINS, pay_columns
from ..functions.text import html_to_text, one_line
from .broadcast import small_side
from .codes import CODE_NAMES_CTE, code_names, domain

ONLINE_CHANNELS = ("MG", "CF", "FF")       # homepage, quick and form applications
INCENTIVE_YES = "인센티브 있음"             # "has incentive"
INCENTIVE_NO = "인센티브 없음"              # "no incentive"

# An upper estimate of one employer's row: name, address and codes.
COMPANY_ROW_BYTES = 1_000

# Dictionary domain of each decoded posting/company column.
DECODE_ROLES = [
    ("org_type", "RECRUIT_ORG_TYPE_ALL", "org_type_name"),
    ("hop_loc_code", "ZON", "zone_name"),
    ("hop_city_code", "SGG", "city_name"),
    ("career_type", "RECRUIT_CAREER_RANGE_JOB", "career_req_desc"),
    ("invite_type", "RECRUIT_INVITE_TYPE_SEARCH", "invite_type_desc"),
    ("rec_reason", "RECRUIT_REC_REASON", "reason_for_recruitment"),
]


def _published(postings: DataFrame) -> DataFrame:
    return postings.filter(flag_is("approval_flag", "Y") & flag_is("display_flag", "Y")
                           & flag_is("del_flag", "N"))


def _inside(start: str, end: str) -> F.Column:
    return (F.col("start_date") >= F.lit(start).cast("date")) & (F.col("end_date") <= F.lit(end).cast("date"))


def active_postings(postings: DataFrame, start: str, end: str) -> DataFrame:
    """Approved, displayed, undeleted postings lying wholly inside [start, end]."""
    return _published(postings).filter(_inside(start, end)).select("board_idx", "start_date", "end_date")


def channel_list(apply_type) -> F.Column:
    """The channel list with every space removed, split on commas."""
    return F.split(F.replace(F.col(apply_type) if isinstance(apply_type, str) else apply_type,
                             F.lit(" "), F.lit("")), ",")


def _online(postings: DataFrame) -> DataFrame:
    """Published postings that accept at least one online channel (MG, CF or FF)."""
    online = F.arrays_overlap(channel_list("apply_type"), F.array(*[F.lit(c) for c in ONLINE_CHANNELS]))
    return _published(postings).filter(F.coalesce(online, F.lit(False)))


def online_rows(postings: DataFrame, start: str, end: str) -> DataFrame:
    """Active online postings with all their columns."""
    return _online(postings).filter(_inside(start, end))


def open_rows(postings: DataFrame, day: str) -> DataFrame:
    """Online postings that take applications on ``day``, with all their columns."""
    return _online(postings).filter(F.lit(day).cast("date").between(F.col("start_date"), F.col("end_date")))


def online_postings(postings: DataFrame, start: str, end: str) -> DataFrame:
    """Active postings accepting at least one online channel (MG, CF or FF)."""
    return online_rows(postings, start, end).select("board_idx", "apply_type")


def posting_channels(postings: DataFrame) -> DataFrame:
    """One row per (posting, position) of its channel list, for published postings."""
    src = _published(postings).filter(F.col("apply_type").isNotNull() & (F.col("apply_type") != ""))
    return src.select("board_idx", F.posexplode(channel_list("apply_type")).alias("pos", "apply_code")) \
        .select("board_idx", (F.col("pos") + 1).cast("int").alias("pos"), "apply_code")


def specialty_names(posting_codes: DataFrame, code_dict: DataFrame) -> DataFrame:
    """(board_idx, name) of every posting's known specialty codes."""
    names = domain(code_names(code_dict), "SPC", "map_code", "name")
    return (posting_codes.filter(F.col("map_type") == "SPC").join(names, "map_code")
            .filter(F.col("name").isNotNull() & (F.col("name") != "")).select("board_idx", "name"))


def _specialty_lists(names: DataFrame) -> DataFrame:
    return names.groupBy("board_idx").agg(join_sorted_distinct(F.collect_set("name")).alias("specialties"))


def posting_specialties(kept: DataFrame, posting_codes: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Distinct specialty names of each kept posting's SPC codes, sorted, comma-space joined."""
    codes = posting_codes.join(kept.select("board_idx"), "board_idx", "left_semi")
    return _specialty_lists(specialty_names(codes, code_dict))


def _method_lists(rows: DataFrame, code_dict: DataFrame) -> DataFrame:
    names = domain(code_names(code_dict), "RECRUIT_APPLY_TYPE", "apply_code", "name")
    named = posting_channels(rows).join(names, "apply_code").filter(F.col("name").isNotNull())
    return named.groupBy("board_idx").agg(join_sorted_distinct(F.collect_set("name")).alias("apply_methods"))


def posting_apply_methods(kept: DataFrame, postings: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Distinct names of all listed channels of each kept posting, offline ones included."""
    return _method_lists(postings.join(kept.select("board_idx"), "board_idx", "left_semi"), code_dict)


def _with_decoded(rows: DataFrame, companies: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Add employer, region and the names of a posting's codes to posting rows."""
    names = code_names(code_dict)
    company = companies.select(F.col("u_id").alias("c_u_id"), F.col("org_name").alias("organization_name"),
                               F.col("hos_addr").alias("address"), "org_type", "hop_loc_code", "hop_city_code")
    df = rows.join(small_side(company, row_bytes=COMPANY_ROW_BYTES), F.col("u_id") == F.col("c_u_id"), "left")
    for source, kbn, alias in DECODE_ROLES:
        df = df.join(domain(names, kbn, source, alias), source, "left")
    region = F.coalesce(F.concat(F.col("zone_name"), F.lit(" "), F.col("city_name")),
                        F.col("zone_name"), F.col("city_name"))
    return df.withColumn("region", region)


def decode_postings(kept: DataFrame, postings: DataFrame, companies: DataFrame,
                    code_dict: DataFrame) -> DataFrame:
    """Employer, organisation type, region, career, invite and reason names per kept posting."""
    rows = (postings.join(kept.select("board_idx"), "board_idx", "left_semi")
            .select("board_idx", "u_id", "career_type", "invite_type", "rec_reason"))
    return _with_decoded(rows, companies, code_dict).select(
        "board_idx", "organization_name", "address", "org_type_name", "region", "career_req_desc",
        "invite_type_desc", "reason_for_recruitment")


def pay_domain(pay_type) -> F.Column:
    t = F.col(pay_type) if isinstance(pay_type, str) else pay_type
    expr = None
    for code, kbn in PAY_LABEL_DOMAINS.items():
        expr = F.when(t == code, F.lit(kbn)) if expr is None else expr.when(t == code, F.lit(kbn))
    return expr


def _with_pay_label(rows: DataFrame, code_dict: DataFrame) -> DataFrame:
    names = code_names(code_dict).select(F.col("kbn").alias("pay_kbn"), F.col("code").alias("pay_code"),
                                         F.col("code_name").alias("pay_view"))
    keyed = rows.withColumn("pay_kbn", pay_domain("pay_type")).withColumn("pay_code", F.col("pay").cast("string"))
    return keyed.join(names, ["pay_kbn", "pay_code"], "left")


def pay_label_join(kept: DataFrame, postings: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Label of each kept posting's pay value in the domain its pay type selects."""
    rows = postings.join(kept.select("board_idx"), "board_idx", "left_semi").select("board_idx", "pay_type", "pay")
    return _with_pay_label(rows, code_dict).select("board_idx", "pay_view")


def without_pay_label(rows: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Posting rows whose pay value is an amount, not a code for a label."""
    return _with_pay_label(rows, code_dict).filter(F.col("pay_view").isNull())


def with_zone(rows: DataFrame, companies: DataFrame, code_dict: DataFrame) -> DataFrame:
    """Posting rows with the name of the employer's ``zone``, null when unknown."""
    zones = companies.select("u_id", "hop_loc_code").join(
        domain(code_names(code_dict), "ZON", "hop_loc_code", "zone"), "hop_loc_code", "left").select("u_id", "zone")
    return rows.join(small_side(zones, row_bytes=COMPANY_ROW_BYTES), "u_id", "left")


def posting_pay_columns(postings: DataFrame) -> DataFrame:
    """Pay type name and daily, monthly and yearly pay in won for every posting."""
    cols = pay_columns("pay_type", "pay")
    return postings.select("board_idx", *[c.alias(n) for n, c in cols.items()])


def incentive_status(flag) -> F.Column:
    return F.when(flag_is(flag, "Y"), F.lit(INCENTIVE_YES)).otherwise(F.lit(INCENTIVE_NO))


def posting_labels(postings: DataFrame) -> DataFrame:
    """Incentive label for every posting."""
    return postings.select("board_idx", incentive_status("incentive_flag").alias("incentive_status"))


def dedupe_by_key(postings: DataFrame) -> DataFrame:
    """One row per board_idx: latest reg_date, ties by title ascending, nulls last.

    ``min_by`` over a sort key keeps this a partial (map-side) aggregation
    instead of a window over every row.
    """
    key = F.struct(F.col("reg_date").isNull().alias("no_date"),
                   (F.lit(0) - F.unix_micros(F.col("reg_date").cast("timestamp"))).alias("newest"),
                   F.col("title").isNull().alias("no_title"), F.col("title").alias("title"))
    pick = postings.groupBy("board_idx").agg(F.min_by(F.struct("reg_date", "title"), key).alias("row"))
    return pick.select("board_idx", "row.reg_date", "row.title")


def limit_rows(postings: DataFrame, n: int | None) -> DataFrame:
    """The n postings with the smallest board_idx; all rows when n is absent or not positive."""
    df = postings.select("board_idx", "title", "start_date", "end_date")
    if n is None or n <= 0:
        return df
    return df.orderBy("board_idx").limit(int(n))


def html_corpus_text(postings: DataFrame) -> DataFrame:
    """Each posting's HTML content as clean text lines."""
    return postings.select("board_idx", html_to_text("content").alias("text"))


def posting_text(postings: DataFrame) -> DataFrame:
    """Posting content cleaned and flattened to one line ('' for null)."""
    return postings.select("board_idx", one_line(html_to_text("content")).alias("content"))


def required_value_check(kept: DataFrame, specialties: DataFrame) -> DataFrame:
    """Kept postings whose specialty list is missing or blank (empty means the check passes)."""
    df = kept.select("board_idx").join(specialties, "board_idx", "left")
    s = strip_ws("specialties")
    return df.filter(s.isNull() | (s == "")).select("board_idx")


class MissingSpecialtiesError(ValueError):
    """Raised when extracted postings lack a specialty."""


def job_features(rows: DataFrame, posting_codes: DataFrame, code_dict: DataFrame, companies: DataFrame,
                 clean_content: bool = True) -> DataFrame:
    """The raw posting table of ``rows``, the chosen postings with all their columns.

    Everything but the two lists is added to the posting's own row, so that
    the postings are read once for it and once, in two columns, for the channels.
    """
    content = one_line(html_to_text("content")) if clean_content else F.coalesce("content", F.lit(""))
    decoded = _with_decoded(_with_pay_label(rows, code_dict), companies, code_dict)
    df = decoded.withColumns({**pay_columns("pay_type", "pay"), "incentive_status": incentive_status("incentive_flag"),
                              "content": content})
    return (df.join(_specialty_lists(specialty_names(posting_codes, code_dict)), "board_idx", "left")
            .join(_method_lists(rows, code_dict), "board_idx", "left").select(*JOB_FEATURE_COLUMNS))


JOB_FEATURE_COLUMNS = [
    "board_idx", "specialties", "apply_methods", "pay_view", "pay_type_name", "pay_day", "pay_month",
    "pay_year", "incentive_status", "organization_name", "org_type_name", "region", "address",
    "start_date", "end_date", "expire_date", "career_req_desc", "invite_type_desc",
    "reason_for_recruitment", "title", "content",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the source tables, default window.

PUBLISHED = "approval_flag = 'Y' AND display_flag = 'Y' AND del_flag = 'N'"
ACTIVE_POSTINGS_SQL = f"""
SELECT board_idx, start_date, end_date FROM postings
WHERE {PUBLISHED} AND start_date >= DATE '2024-09-01' AND end_date <= DATE '2025-08-31'
"""
ONLINE_POSTINGS_SQL = f"""
SELECT board_idx, apply_type FROM postings
WHERE {PUBLISHED} AND start_date >= DATE '2024-09-01' AND end_date <= DATE '2025-08-31'
  AND list_has_any(string_split(replace(apply_type, ' ', ''), ','), ['MG', 'CF', 'FF'])
"""
ONLINE_CTE = f"online AS ({ONLINE_POSTINGS_SQL})"
POSTING_CHANNELS_SQL = f"""
SELECT board_idx, CAST(pos AS INTEGER) AS pos, parts[pos] AS apply_code
FROM (SELECT board_idx, string_split(replace(apply_type, ' ', ''), ',') AS parts FROM postings
      WHERE {PUBLISHED} AND apply_type IS NOT NULL AND apply_type <> '') t,
     range(1, len(parts) + 1) r(pos)
"""
POSTING_SPECIALTIES_BODY = """
SELECT pc.board_idx, string_agg(DISTINCT n.code_name, ', ' ORDER BY n.code_name) AS specialties
FROM posting_codes pc JOIN code_names n ON n.kbn = 'SPC' AND n.code = pc.map_code
WHERE pc.map_type = 'SPC' AND pc.board_idx IN (SELECT board_idx FROM online)
  AND n.code_name IS NOT NULL AND n.code_name <> ''
GROUP BY pc.board_idx
"""
POSTING_SPECIALTIES_SQL = f"WITH {ONLINE_CTE}, {CODE_NAMES_CTE} {POSTING_SPECIALTIES_BODY}"
POSTING_APPLY_METHODS_SQL = f"""
WITH {ONLINE_CTE}, {CODE_NAMES_CTE},
ch AS (SELECT board_idx, unnest(string_split(replace(apply_type, ' ', ''), ',')) AS apply_code FROM online)
SELECT ch.board_idx, string_agg(DISTINCT n.code_name, ', ' ORDER BY n.code_name) AS apply_methods
FROM ch JOIN code_names n ON n.kbn = 'RECRUIT_APPLY_TYPE' AND n.code = ch.apply_code
WHERE n.code_name IS NOT NULL
GROUP BY ch.board_idx
"""
DECODE_POSTINGS_SELECT = """
  c.org_name AS organization_name, c.hos_addr AS address, ot.code_name AS org_type_name,
  coalesce(z.code_name || ' ' || s.code_name, z.code_name, s.code_name) AS region,
  cr.code_name AS career_req_desc, it.code_name AS invite_type_desc, rr.code_name AS reason_for_recruitment
"""
DECODE_POSTINGS_JOINS = """
LEFT JOIN companies c ON c.u_id = p.u_id
LEFT JOIN code_names ot ON ot.kbn = 'RECRUIT_ORG_TYPE_ALL' AND ot.code = c.org_type
LEFT JOIN code_names z ON z.kbn = 'ZON' AND z.code = c.hop_loc_code
LEFT JOIN code_names s ON s.kbn = 'SGG' AND s.code = c.hop_city_code
LEFT JOIN code_names cr ON cr.kbn = 'RECRUIT_CAREER_RANGE_JOB' AND cr.code = p.career_type
LEFT JOIN code_names it ON it.kbn = 'RECRUIT_INVITE_TYPE_SEARCH' AND it.code = p.invite_type
LEFT JOIN code_names rr ON rr.kbn = 'RECRUIT_REC_REASON' AND rr.code = p.rec_reason
"""
DECODE_POSTINGS_SQL = f"""
WITH {ONLINE_CTE}, {CODE_NAMES_CTE}
SELECT p.board_idx, {DECODE_POSTINGS_SELECT}
FROM postings p {DECODE_POSTINGS_JOINS}
WHERE p.board_idx IN (SELECT board_idx FROM online)
"""
PAY_VIEW_EXPR = """(SELECT n.code_name FROM code_names n
   WHERE n.kbn = CASE p.pay_type WHEN 5 THEN 'RECRUIT_NET_PAY_TYPE' WHEN 6 THEN 'RECRUIT_GROSS_PAY_TYPE'
                                 WHEN 7 THEN 'RECRUIT_DAY_PAY_TYPE' END
     AND n.code = CAST(p.pay AS VARCHAR))"""
PAY_LABEL_JOIN_SQL = f"""
WITH {ONLINE_CTE}, {CODE_NAMES_CTE}
SELECT p.board_idx, {PAY_VIEW_EXPR} AS pay_view
FROM postings p WHERE p.board_idx IN (SELECT board_idx FROM online)
"""
PAY_COLUMNS_SELECT = """
  CASE pay_type WHEN 5 THEN 'Net(세후) 월급' WHEN 6 THEN 'Gross(세전) 연봉' WHEN 7 THEN 'Day 일급'
       ELSE '급여 정보 없음' END AS pay_type_name,
  CASE WHEN pay_type = 7 THEN pay * 10000 END AS pay_day,
  CASE WHEN pay_type = 5 THEN pay * 10000
       WHEN pay_type = 6 THEN CAST(round(CAST(pay AS DECIMAL(20,0)) / 12) AS BIGINT) * 10000 END AS pay_month,
  CASE WHEN pay_type = 5 THEN pay * 12 * 10000 WHEN pay_type = 6 THEN pay * 10000 END AS pay_year
"""
POSTING_PAY_COLUMNS_SQL = f"SELECT board_idx, {PAY_COLUMNS_SELECT} FROM postings"
POSTING_LABELS_SQL = """
SELECT board_idx, CASE WHEN incentive_flag = 'Y' THEN '인센티브 있음' ELSE '인센티브 없음' END AS incentive_status
FROM postings
"""
DEDUPE_BY_KEY_SQL = """
SELECT board_idx, reg_date, title FROM (
  SELECT board_idx, reg_date, title,
         row_number() OVER (PARTITION BY board_idx ORDER BY reg_date DESC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM postings) WHERE rn = 1
"""
LIMIT_ROWS_SQL = "SELECT board_idx, title, start_date, end_date FROM postings ORDER BY board_idx LIMIT 1000"
REQUIRED_VALUE_CHECK_SQL = f"""
WITH {ONLINE_CTE}, {CODE_NAMES_CTE}, spec AS ({POSTING_SPECIALTIES_BODY})
SELECT o.board_idx FROM online o LEFT JOIN spec s USING (board_idx)
WHERE s.specialties IS NULL OR trim(s.specialties) = ''
"""
