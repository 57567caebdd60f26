"""Aggregates with explicit missing-value rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_sum(value: Column) -> Column:
    """Sum that is NULL as soon as one input is NULL (no skipping of gaps)."""
    return F.when(F.count(F.lit(1)) == F.count(value), F.sum(value))
