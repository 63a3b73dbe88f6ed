"""Small column helpers shared by all stages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s match Unicode white space, as Python's str.strip does.
_EDGE_WS = r"(?U)^\s+|\s+$"
_ANY_WS = r"(?U)\s+"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (null stays null)."""
    return F.regexp_replace(col(c), _EDGE_WS, "")


def remove_ws(c) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col(c), _ANY_WS, "")


def collapse_ws(c) -> Column:
    """Replace each run of white space with one space."""
    return F.regexp_replace(col(c), _ANY_WS, " ")


def null_if_empty(c) -> Column:
    """The text, or null when it is empty. A condition would work out ``c`` twice, which costs much for cleaned HTML."""
    return F.get(F.array_remove(F.array(col(c)), F.lit("")), F.lit(0))


def clean_str(c) -> Column:
    """Stripped text, or null when the value is null or blank."""
    return null_if_empty(strip_ws(c))


def flag_is(c, value: str = "Y") -> Column:
    """Exact flag test: case and spaces matter, null is false."""
    return F.coalesce(col(c) == F.lit(value), F.lit(False))


def null_if_empty_array(c) -> Column:
    a = col(c)
    return F.when(F.size(a) > 0, a)


def join_sorted_distinct(c, sep: str = ", ") -> Column:
    """Join an array of strings as sorted distinct text, null when empty."""
    a = F.array_sort(F.array_distinct(F.filter(col(c), lambda x: x.isNotNull())))
    return F.when(F.size(a) > 0, F.array_join(a, sep))


def let(value, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Reusing a large sub-expression several times would otherwise copy its
    whole tree at every use.
    """
    return F.element_at(F.transform(F.array(col(value)), body), 1)
