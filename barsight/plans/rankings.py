"""Top-k reports over the metrics: the most valuable days and the most volatile tickers.

A global sort followed by a limit plans as one top-k operator: each task keeps
its best k rows and a single merge sees at most k rows per task.  Ranks are
numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.operators.relational import ranked_top_k
from barsight.plans import metrics as M
from barsight.sources.tables import read_price_bars


def top_traded_value_days(bars: DataFrame, k: int = 10) -> DataFrame:
    """The k dates with the largest mean traded value: rank, date, average_traded_value.

    NaN ranks above every number and nulls last; ties go to the earlier date,
    a null date after all real dates.
    """
    order = [F.col("average_traded_value").desc_nulls_last(), F.col("date").asc_nulls_last()]
    return ranked_top_k(M.mean_traded_value_by_date(bars), order, k).select(
        "rank", "date", "average_traded_value"
    )


def top_volatile_tickers(bars: DataFrame, k: int = 10) -> DataFrame:
    """The k most volatile tickers (unannualized, percent): rank, ticker, annualized_volatility."""
    vol = M.most_volatile_stock(bars).where(F.col("annualized_volatility").isNotNull())
    order = [F.col("annualized_volatility").desc(), F.col("ticker").asc()]
    return ranked_top_k(vol, order, k).select("rank", "ticker", "annualized_volatility")


def run_top_traded_value_days(spark: SparkSession, tables: str) -> DataFrame:
    """The ten dates with the largest mean traded value."""
    return top_traded_value_days(read_price_bars(spark, tables))


def run_top_volatile_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most volatile tickers."""
    return top_volatile_tickers(read_price_bars(spark, tables))
