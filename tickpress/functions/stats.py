"""Aggregate expressions that stay defined on degenerate input.

Spark's ``corr`` raises under ANSI mode when a column is constant; these
return null instead, and are only evaluated over complete pairs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def complete_pair(x: str, y: str) -> Column:
    return F.col(x).isNotNull() & F.col(y).isNotNull()


def pair_count(x: str, y: str) -> Column:
    return F.count(F.when(complete_pair(x, y), F.lit(1)))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null if n < 2 or a side is constant."""
    both = complete_pair(x, y)
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    corr = F.try_divide(F.covar_pop(xs, ys), sx * sy)
    return F.when((pair_count(x, y) >= 2) & (sx > 0) & (sy > 0), corr)
