"""Momentum strategies, by month and by week, tested on the bar history."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.plans.curation import run_weekly_bars
from barsight.plans.returns import month_closes
from barsight.sources.catalog import stage_table
from barsight.sources.tables import read_price_bars


def momentum_backtest(bars: DataFrame, share: int = 10) -> DataFrame:
    """Hold each month the tenth of tickers that gained most in the year before; compare with holding all.

    A ticker can be held when it has closes of the month before and of twelve
    months before that.  One that doesn't trade in the month returns 0.  Output
    per month: month, n_eligible, n_held, strategy_return, market_return and the
    growth of both since the first month.  Nothing dated in a month or later
    decides what is held in it.
    """
    closes = month_closes(bars.where(F.abs("close") < math.inf)).withColumnRenamed("month_close", "close")
    return _backtest(closes, "month", lambda month, n: F.add_months(month, n), 12, share)


def weekly_momentum(weekly: DataFrame, share: int = 10) -> DataFrame:
    """:func:`momentum_backtest` week by week, by the gain over 52 weeks; ``weekly`` is the output of ``weekly_bars``.

    Output as there, with ``week_start`` (the week's Monday) in place of the month.
    """
    closes = weekly.where(F.abs("close") < math.inf).select("ticker", "week_start", "close")
    return _backtest(closes, "week_start", lambda week, n: F.date_add(week, 7 * n), 52, share)


def _backtest(closes: DataFrame, period: str, later: Callable[[str, int], Column], back: int, share: int) -> DataFrame:
    """Hold in each period the best tenth by the gain over ``back`` periods up to the one before.

    ``closes`` has ticker, the period's first day and close.
    """
    closes = stage_table(closes, "period-closes")
    last = closes.select("ticker", later(period, 1).alias(period), F.col("close").alias("last"))
    past = closes.select("ticker", later(period, back + 1).alias(period), F.col("close").alias("past"))
    rows = last.join(past, ["ticker", period]).join(closes, ["ticker", period], "left")
    rows = rows.join(F.broadcast(closes.select(period).distinct()), period, "left_semi")
    gain = F.col("last") / F.col("past")
    rows = rows.select(period, "ticker", gain.alias("gain"), F.coalesce(F.col("close") / F.col("last") - 1, F.lit(0.0)).alias("result"))
    # Ranks count on over steps of the gain, so no task has to sort a period's tickers.
    rows = stage_table(rows.withColumn("step", F.floor(F.log2("gain") * 32)), "momentum")
    ahead = Window.partitionBy(period).orderBy(F.col("step").desc())
    steps = rows.groupBy(period, "step").count().select(
        period, "step",
        F.coalesce(F.sum("count").over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("count").over(Window.partitionBy(period)).alias("n"),
    )
    place = F.row_number().over(Window.partitionBy(period, "step").orderBy(F.col("gain").desc(), "ticker"))
    held = F.col("before") + F.col("place") <= F.ceil(F.col("n") / share)
    periods = rows.withColumn("place", place).join(steps, [period, "step"]).groupBy(period).agg(
        F.count("*").alias("n_eligible"),
        F.count(F.when(held, 1)).alias("n_held"),
        F.avg(F.when(held, F.col("result"))).alias("strategy_return"),
        F.avg("result").alias("market_return"),
    )
    so_far = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, 0)  # one row per period of history
    return periods.select(
        "*",
        F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_growth"),
        F.product(1 + F.col("market_return")).over(so_far).alias("market_growth"),
    )


def run_momentum_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """The momentum strategy over the whole bar history."""
    return momentum_backtest(read_price_bars(spark, tables))


def run_weekly_momentum(spark: SparkSession, tables: str) -> DataFrame:
    """The weekly strategy over trusted bars."""
    return weekly_momentum(run_weekly_bars(spark, tables))
