"""Size-checked broadcast.

A side is broadcast only after a bounded count proves it small; otherwise
the join stays a shuffle join that adaptive execution may still rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, row_bytes: int | None = None,
               max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    With ``row_bytes`` (an upper estimate of one row, e.g. for wide vectors)
    the row bound also keeps the broadcast under ``max_bytes``. The count
    reads at most ``bound + 1`` rows, so the check itself is bounded.
    """
    bound = max_rows if not row_bytes else min(max_rows, max(1, max_bytes // row_bytes))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df
