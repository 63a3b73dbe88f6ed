"""The code dictionary: (domain, code) -> name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .broadcast import small_side

# The dictionary has a fixed size (a few hundred rows); this bound is checked.
CODE_DICT_MAX_ROWS = 100_000


def code_names(code_dict: DataFrame) -> DataFrame:
    """One name per (kbn, code); a repeated pair resolves to its smallest name.

    The size check runs once per dictionary DataFrame; later calls reuse the result.
    """
    cached = getattr(code_dict, "_medmatch_code_names", None)
    if cached is not None:
        return cached
    names = code_dict.groupBy("kbn", "code").agg(F.min("code_name").alias("code_name"))
    names = small_side(names, CODE_DICT_MAX_ROWS)
    code_dict._medmatch_code_names = names
    return names


def domain(names: DataFrame, kbn: str, code_alias: str, name_alias: str) -> DataFrame:
    """The (code, name) pairs of one domain, renamed for a join."""
    return (names.filter(F.col("kbn") == kbn)
            .select(F.col("code").alias(code_alias), F.col("code_name").alias(name_alias)))


# DuckDB form of code_names, used by reference queries.
CODE_NAMES_CTE = "code_names AS (SELECT kbn, code, min(code_name) AS code_name FROM code_dict GROUP BY kbn, code)"
