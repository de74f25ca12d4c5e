"""Readers for the bar tables stored as Parquet.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(``price_bars.parquet``, ``bar_updates.parquet`` and so on).  Readers only
declare the scan; projections and filters applied later are pushed into it by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a daily bar, in table order.
BAR_COLUMNS = ("ticker", "Date", "open", "high", "low", "close", "volume")

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

BAR_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

BAR_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(folder, name))


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars: ticker, Date, open, high, low, close, volume."""
    return read_table(spark, folder, "price_bars")


def read_bar_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The bar revision feed (intraday, final and correction revisions)."""
    return read_table(spark, folder, "bar_updates")


def read_bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of delivered vendor CSV files."""
    return read_table(spark, folder, "bar_lines")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Security master: one row per listed ticker."""
    return read_table(spark, folder, "listings")


def read_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange calendars: closed and half-session weekdays per exchange."""
    return read_table(spark, folder, "trading_days")


def read_range_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request log of the metrics service."""
    return read_table(spark, folder, "range_requests")
