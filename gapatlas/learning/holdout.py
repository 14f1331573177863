"""Deterministic train/holdout split."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_PERCENT = 20


def is_held_out(column: str) -> Column:
    """Flag holdout rows by hashing the column, so the split is independent of labels, row order and partitioning."""
    return expr(f"pmod(xxhash64({column}), 100) < {HOLDOUT_PERCENT}")
