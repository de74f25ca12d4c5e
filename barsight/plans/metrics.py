"""The three metric jobs over daily bars and the refresh that runs them together.

* ``average_daily_return``: per date, the equal-weighted mean simple return of
  all tickers, in percent (4 decimals); published partitioned by date.
* ``highest_average_traded_value``: the one date with the largest mean traded
  value (close times volume); published as one file.
* ``most_volatile_stock``: per ticker, the sample standard deviation of daily
  log returns in percent (4 decimals).  Despite the table's name it is neither
  annualized nor ranked; :func:`annualized_volatility` and
  :func:`barsight.plans.rankings.top_volatile_tickers` give those views.

Each job reads all input rows, logs how many it read, then publishes its
table and registers it in the catalog.
"""

from __future__ import annotations

import logging
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.functions.columns import as_percent
from barsight.operators.moments import step_count, step_mean, step_stddev
from barsight.operators.series import (
    WEIGHT,
    lag_steps,
    log_return_steps,
    log_returns_of,
    simple_return_steps,
    simple_returns_of,
)
from barsight.sources.catalog import (
    Workspace,
    new_workspace,
    publish_partitioned,
    publish_single_file,
    publish_table,
    read_metric_table,
)
from barsight.sources.tables import read_price_bars

log = logging.getLogger("barsight")

AVERAGE_DAILY_RETURN = "average_daily_return"
HIGHEST_AVERAGE_TRADED_VALUE = "highest_average_traded_value"
MOST_VOLATILE_STOCK = "most_volatile_stock"
METRIC_TABLES = (AVERAGE_DAILY_RETURN, HIGHEST_AVERAGE_TRADED_VALUE, MOST_VOLATILE_STOCK)

TRADING_DAYS_PER_YEAR = 252


def row_count(bars: DataFrame) -> DataFrame:
    """One row, ``row_count``: all loaded rows, incomplete and repeated ones included."""
    return bars.agg(F.count(F.lit(1)).alias("row_count"))


def log_rows_read(bars: DataFrame, job: str) -> int:
    """Count the input rows and log the number, as every metric job does."""
    n = bars.count()
    log.info("%s: loaded %d rows", job, n)
    return n


# ---------------------------------------------------------------------------
# Per-date and per-ticker building blocks


def mean_return_by_date(bars: DataFrame) -> DataFrame:
    """Unrounded equal-weighted mean simple return per date: date, mean_return, n_returns."""
    return (
        simple_return_steps(bars)
        .groupBy("Date")
        .agg(step_mean("daily_return").alias("mean_return"), step_count().alias("n_returns"))
        .select(F.col("Date").alias("date"), "mean_return", "n_returns")
    )


def traded_value_column() -> F.Column:
    return F.col("close").cast("double") * F.col("volume").cast("double")


def mean_traded_value_by_date(bars: DataFrame) -> DataFrame:
    """Mean of close * volume per date over all rows; a null date is its own group.

    Nulls are skipped (null when a date has no traded value) and a NaN close
    makes the mean NaN.  Plans as partial plus final aggregate on the date.
    """
    return (
        bars.groupBy("Date")
        .agg(F.avg(traded_value_column()).alias("average_traded_value"))
        .select(F.col("Date").alias("date"), "average_traded_value")
    )


def return_stddev_by_ticker(bars: DataFrame) -> DataFrame:
    """Unrounded sample standard deviation of log returns per ticker: ticker, n_returns, stddev_return."""
    return log_return_steps(bars).groupBy("ticker").agg(
        step_count().alias("n_returns"), step_stddev("daily_return").alias("stddev_return")
    )


# ---------------------------------------------------------------------------
# The three metrics


def average_daily_return(bars: DataFrame) -> DataFrame:
    """Per date: ``date``, ``average_return`` = mean simple return times 100, 4 decimals.

    Rounding happens once, after averaging.  Dates without a complete return
    are absent.
    """
    return average_daily_return_of(simple_return_steps(bars))


def average_daily_return_of(returns: DataFrame) -> DataFrame:
    """:func:`average_daily_return` from complete simple-return steps."""
    return (
        returns
        .groupBy("Date")
        .agg(as_percent(step_mean("daily_return")).alias("average_return"))
        .select(F.col("Date").alias("date"), "average_return")
    )


def highest_average_traded_value(bars: DataFrame) -> DataFrame:
    """The one date with the largest mean traded value: ``date``, ``average_traded_value``.

    Nothing is dropped first.  NaN ranks above every number and null below;
    ties go to the earliest date, a null date after all real dates.  Empty
    input gives no row.  The sort and limit plan as one top-k operator.
    """
    return (
        mean_traded_value_by_date(bars)
        .orderBy(F.col("average_traded_value").desc_nulls_last(), F.col("date").asc_nulls_last())
        .limit(1)
    )


def ticker_volatility(bars: DataFrame, periods_per_year: int = 1) -> DataFrame:
    """Per ticker: sample standard deviation of daily log returns in percent, 4 decimals.

    With ``periods_per_year = 1`` (the published metric) nothing is
    annualized; any other value multiplies by its square root before rounding.
    Null for a ticker with one usable return; absent with none.
    """
    return ticker_volatility_of(log_return_steps(bars), periods_per_year)


def ticker_volatility_of(returns: DataFrame, periods_per_year: int = 1) -> DataFrame:
    """:func:`ticker_volatility` from complete log-return steps."""
    sd = step_stddev("daily_return")
    if periods_per_year != 1:
        sd = sd * F.lit(math.sqrt(periods_per_year))
    return returns.groupBy("ticker").agg(as_percent(sd).alias("annualized_volatility"))


def most_volatile_stock(bars: DataFrame) -> DataFrame:
    """The published volatility metric: every ticker, not annualized, not ranked."""
    return ticker_volatility(bars, periods_per_year=1)


def annualized_volatility(bars: DataFrame) -> DataFrame:
    """Per ticker volatility scaled to 252 trading periods a year, in percent."""
    return ticker_volatility(bars, periods_per_year=TRADING_DAYS_PER_YEAR)


# ---------------------------------------------------------------------------
# Jobs: compute, publish, register


def publish_average_daily_return(bars: DataFrame, ws: Workspace) -> DataFrame:
    """Run the average daily return job and return the published table."""
    log_rows_read(bars, AVERAGE_DAILY_RETURN)
    publish_partitioned(
        average_daily_return(bars), ws.database, AVERAGE_DAILY_RETURN, ws.path(AVERAGE_DAILY_RETURN)
    )
    return read_metric_table(bars.sparkSession, ws.database, AVERAGE_DAILY_RETURN).select(
        "date", "average_return"
    )


def publish_highest_average_traded_value(bars: DataFrame, ws: Workspace) -> DataFrame:
    """Run the most valuable day job and return the published one-file table."""
    log_rows_read(bars, HIGHEST_AVERAGE_TRADED_VALUE)
    publish_single_file(
        highest_average_traded_value(bars),
        ws.database,
        HIGHEST_AVERAGE_TRADED_VALUE,
        ws.path(HIGHEST_AVERAGE_TRADED_VALUE),
    )
    return read_metric_table(bars.sparkSession, ws.database, HIGHEST_AVERAGE_TRADED_VALUE)


def publish_most_volatile_stock(bars: DataFrame, ws: Workspace) -> DataFrame:
    """Run the volatility job and return the published table."""
    log_rows_read(bars, MOST_VOLATILE_STOCK)
    publish_table(most_volatile_stock(bars), ws.database, MOST_VOLATILE_STOCK, ws.path(MOST_VOLATILE_STOCK))
    return read_metric_table(bars.sparkSession, ws.database, MOST_VOLATILE_STOCK)


def highest_average_traded_value_of(steps: DataFrame) -> DataFrame:
    """:func:`highest_average_traded_value` from lag steps (weighted rows, nothing dropped)."""
    tv = traded_value_column()
    w = F.col(WEIGHT)
    per_date = steps.groupBy("Date").agg(
        (F.sum(tv * w) / F.sum(F.when(tv.isNotNull(), w))).alias("average_traded_value")
    )
    return (
        per_date.select(F.col("Date").alias("date"), "average_traded_value")
        .orderBy(F.col("average_traded_value").desc_nulls_last(), F.col("date").asc_nulls_last())
        .limit(1)
    )


def refresh_metrics(bars: DataFrame, ws: Workspace) -> DataFrame:
    """Rebuild all three metric tables from one read of the bars.

    The bars are read once into their weighted lag steps (copies collapsed,
    previous close attached), which are persisted and shared: the return
    average, the traded-value day and the volatility all derive from them, so
    the series window also runs once.  A lost cached block is recomputed from
    its lineage.  Each table is replaced whole, so a run after an interrupted
    one leaves complete tables and no stale partition.  Returns one row per
    table: ``table_name``, ``row_count`` (rows it holds).
    """
    spark = bars.sparkSession
    steps = lag_steps(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = steps.agg(F.sum(WEIGHT)).first()[0] or 0
        log.info("refresh_metrics: loaded %d rows", n)
        publish_partitioned(
            average_daily_return_of(simple_returns_of(steps)),
            ws.database,
            AVERAGE_DAILY_RETURN,
            ws.path(AVERAGE_DAILY_RETURN),
        )
        publish_single_file(
            highest_average_traded_value_of(steps),
            ws.database,
            HIGHEST_AVERAGE_TRADED_VALUE,
            ws.path(HIGHEST_AVERAGE_TRADED_VALUE),
        )
        publish_table(
            ticker_volatility_of(log_returns_of(steps)),
            ws.database,
            MOST_VOLATILE_STOCK,
            ws.path(MOST_VOLATILE_STOCK),
        )
    finally:
        steps.unpersist()
    return metric_row_counts(spark, ws)


def metric_row_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Rows held by each published metric table: ``table_name``, ``row_count``."""
    frames = [
        read_metric_table(spark, ws.database, t).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in METRIC_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_average_daily_return(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``average_daily_return`` from ``price_bars`` into a fresh workspace."""
    return publish_average_daily_return(read_price_bars(spark, tables), new_workspace(spark))


def run_highest_average_traded_value(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``highest_average_traded_value`` from ``price_bars`` into a fresh workspace."""
    return publish_highest_average_traded_value(read_price_bars(spark, tables), new_workspace(spark))


def run_most_volatile_stock(spark: SparkSession, tables: str) -> DataFrame:
    """Publish ``most_volatile_stock`` from ``price_bars`` into a fresh workspace."""
    return publish_most_volatile_stock(read_price_bars(spark, tables), new_workspace(spark))


def run_refresh_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the three metric tables from ``price_bars`` in a fresh workspace."""
    return refresh_metrics(read_price_bars(spark, tables), new_workspace(spark))
