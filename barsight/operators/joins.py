"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only when it is.

    The small side's rows are counted first (one cheap aggregate).  Up to
    ``max_rows`` it is broadcast, so the big side is neither shuffled nor skewed
    by hot keys; beyond that the join is left to the planner (a shuffle join,
    with adaptive skew handling).
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
