"""Default parameters of the pipeline.

Windows, the as-of month and seeds are always explicit arguments of the
operators; these are only the defaults the job runners pass.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters shared by one run of the pipeline."""

    window_start: str = "2024-09-01"   # first day of the extract window, inclusive
    window_end: str = "2025-08-31"     # last day of the extract window, inclusive
    as_of: str = "2025-08"             # month that open career spans end in
    seed: int = 42
    negative_ratio: int = 3
    folds: int = 5
    holdout_fraction: float = 0.2


DEFAULT = PipelineConfig()

# Backtest windows: twelve training months and the month after them.
TRAIN_WINDOW = ("2024-09-01", "2025-08-31")
TEST_WINDOW = ("2025-09-01", "2025-09-30")

# The seven model features, in the order every model sees them.
FEATURES = [
    "spec_match",
    "distance_home",
    "distance_office",
    "career_match",
    "career_gap",
    "is_career_irrelevant",
    "similarity",
]
