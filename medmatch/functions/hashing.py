"""Seeded hashing: repeatable pseudo-random numbers that do not depend on
row order or partitioning, so sampling and splitting give the same rows on
any cluster layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import col


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns (non-negative)."""
    h = F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])
    return F.abs(h % F.lit(1 << 62))


def seeded_uniform(seed: int, *cols) -> Column:
    """A repeatable number in [0, 1) per distinct key."""
    return seeded_hash(seed, *cols) / F.lit(float(1 << 62))


def permuted(index, size, seed: int, *key, rounds: int = 24) -> Column:
    """Position of ``index`` in a pseudorandom order of 0 .. ``size`` - 1, a different one per seed and key.

    A swap-or-not shuffle: every round pairs each position with another and
    a hash of the pair decides whether they swap, so that distinct positions
    stay distinct for any size and no order has to be stored.
    """
    n = col(size).cast("bigint")

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(int(seed)), turn, *[col(c) for c in key]), n) + n - at, n)
        chosen = F.xxhash64(F.lit(int(seed) + 1), turn, F.greatest(at, partner), *[col(c) for c in key])
        return F.when(F.pmod(chosen, F.lit(2)) == 1, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), col(index).cast("bigint"), swap)
