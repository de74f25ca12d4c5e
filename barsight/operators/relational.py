"""Date-range and ordering helpers used by the metric jobs and queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.dates import validate_date_range


def between_dates(df: DataFrame, from_date: str, to_date: str, column: str = "date") -> DataFrame:
    """Rows whose date lies in ``[from_date, to_date]``, both ends included.

    The bounds are validated (``YYYY-MM-DD``, real dates, in order) before the
    filter is built; a bad bound raises ``ValueError``.  The bare column is
    compared with date literals, so a date-partitioned table is pruned to the
    partitions in range.
    """
    lo, hi = validate_date_range(from_date, to_date)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows by ``order``; plans as a single top-k operator."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based ``rank``.

    The global sort is fused with the limit (a per-partition top-k, then one
    merge of at most ``k`` rows per partition), after which ranks are numbered
    over those ``k`` rows only.
    """
    top = top_k(df, order, k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank), "*")


def sort_by_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Ascending order by date."""
    return df.orderBy(F.col(column).asc())
