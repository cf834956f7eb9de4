"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, picked by a hash of ``key``; never over twice as many."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < int(share * STEPS)).limit(2 * size)
