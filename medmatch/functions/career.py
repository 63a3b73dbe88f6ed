"""Career rules: résumé month spans, career bands, years and posting requirements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col, remove_ws, strip_ws

# Career band labels by upper bound in months (exclusive); the last has no bound.
CAREER_BANDS = [
    (12, "1년 미만"),
    (36, "1~2년"),
    (60, "3~4년"),
    (84, "5~6년"),
    (108, "7~8년"),
    (120, "9~10년"),
]
BAND_TOP = "10년 이상"
BAND_NONE = "경력 없음"

_YEAR_MONTH = r"^([0-9]{4})\.([0-9]{1,2})$"
_RANGE = r"^([0-9]+)[~\-∼]([0-9]+)년$"
_AT_LEAST = r"^([0-9]+)년이상$"
_UNDER = r"^([0-9]+)년미만$"
_EXACT = r"^([0-9]+)년$"


def month_number(c) -> Column:
    """'yyyy.M' or 'yyyy.MM' text as year*12 + month; null if it does not parse."""
    s = strip_ws(c)
    year = F.regexp_extract(s, _YEAR_MONTH, 1)
    month = F.regexp_extract(s, _YEAR_MONTH, 2)
    ok = F.regexp_like(s, F.lit(_YEAR_MONTH))
    m = (month).try_cast("int")
    return F.when(ok & m.between(1, 12), (year).try_cast("bigint") * 12 + m)


def as_of_month_number(as_of: str) -> int:
    """'yyyy-MM' (or 'yyyy.MM') as year*12 + month."""
    y, m = as_of.replace(".", "-").split("-")[:2]
    return int(y) * 12 + int(m)


def span_months(from_c, to_c, as_of: str) -> Column:
    """Inclusive months of one career span; a blank end means the as-of month.

    Null when the start is blank or either end does not parse.
    """
    end_blank = F.coalesce(strip_ws(to_c) == "", F.lit(True))
    end = F.when(end_blank, F.lit(as_of_month_number(as_of))).otherwise(month_number(to_c))
    return end - month_number(from_c) + 1


def career_band(months) -> Column:
    """Band label for a total of career months; null months mean no career."""
    m = col(months)
    expr = F.when(m.isNull(), F.lit(BAND_NONE))
    for bound, label in CAREER_BANDS:
        expr = expr.when(m < bound, F.lit(label))
    return expr.otherwise(F.lit(BAND_TOP))


def _num(s: Column, pattern: str, group: int = 1) -> Column:
    return (F.regexp_extract(s, pattern, group)).try_cast("int")


def career_years_from_label(label) -> Column:
    """Whole years from a career label: 'N~M년', 'N년이상', 'N년' give N,
    'N년미만' gives max(0, N-1), anything else 0."""
    s = remove_ws(label)
    r = (F.when(F.regexp_like(s, F.lit(_RANGE)), _num(s, _RANGE))
         .when(F.regexp_like(s, F.lit(_AT_LEAST)), _num(s, _AT_LEAST))
         .when(F.regexp_like(s, F.lit(_UNDER)), F.greatest(_num(s, _UNDER) - 1, F.lit(0)))
         .when(F.regexp_like(s, F.lit(_EXACT)), _num(s, _EXACT)))
    return F.coalesce(r, F.lit(0))


def career_requirement(desc) -> Column:
    """Posting requirement text as struct(min, max, irrelevant); first rule wins.

    Blank or '무관' (any) is irrelevant; '신입' (new graduates) is 0 to 1 year;
    'N~M년' is N to M; 'N년이상' is at least N; 'N년' is exactly N; the rest,
    'N년미만' included, is irrelevant.
    """
    s = remove_ws(desc)
    null = F.lit(None).cast("int")

    def req(lo, hi, irrelevant):
        return F.struct(lo.alias("min"), hi.alias("max"), F.lit(irrelevant).alias("irrelevant"))

    irrelevant = req(null, null, 1)
    return (F.when(s.isNull() | (s == "") | s.contains("무관"), irrelevant)
            .when(s.contains("신입"), req(F.lit(0), F.lit(1), 0))
            .when(F.regexp_like(s, F.lit(_RANGE)), req(_num(s, _RANGE), _num(s, _RANGE, 2), 0))
            .when(F.regexp_like(s, F.lit(_AT_LEAST)), req(_num(s, _AT_LEAST), null, 0))
            .when(F.regexp_like(s, F.lit(_EXACT)), req(_num(s, _EXACT), _num(s, _EXACT), 0))
            .otherwise(irrelevant))


def career_fit(years, req_min, req_max, irrelevant) -> Column:
    """struct(match, gap, irrelevant) of c years against a requirement."""
    c, lo, hi, irr = col(years), col(req_min), col(req_max), col(irrelevant)

    def fit(m, gap, i):
        return F.struct(F.lit(m).alias("career_match"), gap.cast("int").alias("career_gap"),
                        F.lit(i).alias("is_career_irrelevant"))

    return (F.when((irr == 1) | lo.isNull(), fit(1, F.lit(0), 1))
            .when(c < lo, fit(0, lo - c, 0))
            .when(hi.isNotNull() & (c > hi), fit(0, c - hi, 0))
            .otherwise(fit(1, F.lit(0), 0)))
