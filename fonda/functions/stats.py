"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column whose values carry few decimals.

    The sum is taken in decimal arithmetic, so it is exact and independent of
    the order in which partial sums meet; only the final division rounds.
    Null values are left out; a group with no value gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col.cast("decimal(20,6)")).cast("double")
    return F.try_divide(total, F.count(col).cast("double"))
