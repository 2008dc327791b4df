"""Guarded arithmetic on measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to a denominator so that a zero reading stays finite.
RATIO_EPSILON = 1e-6


def guarded_ratio(numerator: Column | str, denominator: Column | str, eps: float = RATIO_EPSILON) -> Column:
    """numerator / (denominator + eps); null when either side is null or the guarded denominator is 0."""
    a = F.col(numerator) if isinstance(numerator, str) else numerator
    b = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(a, b + F.lit(eps))
