"""Aggregates over weighted steps.

A steps frame (see :mod:`barsight.operators.series`) carries ``_w``, the number
of input rows a row stands for, and ``_first_step``.  Repeat steps (first step
false) always have a return of exactly zero: their previous close is their own
close.  The aggregates below give the same answer as the plain aggregate over
the expanded rows, without expanding them.  Each is an ordinary Spark aggregate
expression, so it plans as a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsight.operators.series import FIRST_STEP, WEIGHT


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def step_count() -> Column:
    """Number of input rows behind the steps of a group."""
    return F.sum(F.col(WEIGHT))


def step_sum(x: Column | str) -> Column:
    """Sum of a value over the input rows behind the steps."""
    return F.sum(_c(x) * F.col(WEIGHT))


def step_mean(x: Column | str) -> Column:
    """Arithmetic mean over the input rows behind the steps."""
    return step_sum(x) / step_count()


def step_stddev(x: Column | str) -> Column:
    """Sample (n - 1) standard deviation over the input rows behind the steps.

    First steps are summarised by the built-in mean and sample variance; the
    repeat steps are a block of zeros.  The two blocks are combined with the
    pairwise update of Chan, Golub and LeVeque (1979):
    ``M2 = M2_a + M2_b + delta^2 * n_a * n_b / n``, where the zero block has
    ``M2_b = 0`` and mean 0.  Null when fewer than two rows remain.
    """
    first = F.col(FIRST_STEP)
    xf = F.when(first, _c(x))
    n_a = F.count(xf)
    mean_a = F.avg(xf)
    m2_a = F.coalesce(F.var_samp(xf) * (n_a - 1), F.lit(0.0))
    n_b = F.coalesce(F.sum(F.when(~first, F.col(WEIGHT))), F.lit(0))
    n = n_a + n_b
    m2 = m2_a + F.coalesce(mean_a * mean_a * n_a * n_b / n, F.lit(0.0))
    return F.when(n > 1, F.sqrt(m2 / (n - 1)))
