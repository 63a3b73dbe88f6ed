"""Specialty rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import clean_str, col, strip_ws

INTERNAL_MEDICINE = "내과"          # internal medicine
NO_SUBSPECIALTY = "세부분과없음"     # "no sub-specialty"


def user_specialty(major, detail) -> Column:
    """The internal-medicine sub-specialty when given, else the major (blank is null)."""
    m = strip_ws(major)
    d = strip_ws(detail)
    use_detail = (m == INTERNAL_MEDICINE) & d.isNotNull() & (d != "") & (d != NO_SUBSPECIALTY)
    return F.when(use_detail, d).otherwise(clean_str(major))


def fold_specialty(label) -> Column:
    """Any label containing '내과' counts as internal medicine."""
    s = col(label)
    return F.when(s.contains(INTERNAL_MEDICINE), F.lit(INTERNAL_MEDICINE)).otherwise(s)


def specialty_set(specialties) -> Column:
    """A posting's comma list as a distinct array of folded, stripped names."""
    parts = F.transform(F.split(col(specialties), ","), lambda x: strip_ws(x))
    parts = F.filter(parts, lambda x: x != "")
    return F.array_distinct(F.transform(parts, fold_specialty))
