"""End-of-day jobs over curated bars: metric tables from trusted bars only, and the table behind quote pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import as_percent
from barsight.plans.curation import UNTRUSTED, run_trusted_bars, trusted_bars
from barsight.plans.feed import merge_updates_into_bars
from barsight.plans.metrics import AVERAGE_DAILY_RETURN, average_daily_return, refresh_metrics
from barsight.sources.catalog import Workspace, new_workspace, publish_table, read_metric_table
from barsight.sources.tables import read_bar_updates, read_listings, read_price_bars

FACTSHEET = "ticker_factsheet"


def publish_trusted_metrics(bars: DataFrame, updates: DataFrame, listings: DataFrame, ws: Workspace) -> DataFrame:
    """Bring the history up to date, curate it and publish the metric tables from trusted bars only.

    1. Settled bars are merged into the workspace's bar table.
    2. Trusted and rejected bars are published apart.
    3. The three metric tables are replaced by those over the trusted bars.
    Every step replaces what an earlier run left, so a rerun changes nothing.

    Output per date of the history: date, n_trusted, n_quarantined, average_return
    (as published) and raw_return (what all bars, bad ones included, would have
    given); either return is null where its bars have none for the date.
    """
    spark = bars.sparkSession
    history = merge_updates_into_bars(bars, updates, ws)
    trusted = trusted_bars(history, listings, ws)
    refresh_metrics(trusted, ws)
    per_date = lambda rows, name: rows.where(F.col("Date").isNotNull()).groupBy(F.col("Date").alias("date")).agg(F.count("*").alias(name))
    # Every row of the history is in one of the two tables, so their dates are all dates.
    counts = per_date(trusted, "n_trusted").join(per_date(spark.table(ws.name(UNTRUSTED)), "n_quarantined"), "date", "full")
    published = read_metric_table(spark, ws.database, AVERAGE_DAILY_RETURN).select("date", "average_return")
    raw = average_daily_return(history).withColumnRenamed("average_return", "raw_return")
    return counts.fillna(0).join(published, "date", "left").join(raw, "date", "left")


def ticker_factsheet(bars: DataFrame, listings: DataFrame, ws: Workspace) -> DataFrame:
    """Publish the latest close and the past year's figures of every listed ticker, and return the table.

    ``bars`` has one bar per ticker and date.  The year is the 365 days up to the
    latest date of all.  ``return_1y`` is against the last close before the year;
    ``volatility_1y`` is that of log returns in percent; ``sector_rank`` is by
    ``return_1y``, equal ones sharing a rank.  Figures that a ticker lacks are null.
    """
    latest = bars.agg(F.max("Date")).first()[0] or dt.date.min
    in_year = F.col("Date") > F.date_sub(F.lit(latest), 365)
    ends = bars.groupBy("ticker").agg(
        F.max("Date").alias("last_date"),
        F.max_by("close", "Date").alias("last_close"),
        F.max_by("close", F.when(~in_year, F.col("Date"))).alias("past_close"),
    )
    year = bars.where(in_year).select("ticker", "Date", "close", "volume")
    series = Window.partitionBy("ticker").orderBy("Date")  # a year of one ticker at most
    steps = year.join(ends.select("ticker", "past_close"), "ticker").withColumn("before", F.coalesce(F.lag("close").over(series), "past_close"))
    figures = steps.groupBy("ticker").agg(
        F.min("close").alias("low_1y"),
        F.max("close").alias("high_1y"),
        F.avg(F.col("close") * F.col("volume")).alias("mean_traded_value"),
        as_percent(F.stddev_samp(F.ln(F.col("close") / F.col("before")))).alias("volatility_1y"),
    )
    gain = F.when(F.col("low_1y").isNotNull(), F.col("last_close") / F.col("past_close") - 1)
    rows = ends.join(figures, "ticker", "left").withColumn("return_1y", gain)
    rows = listings.select("ticker", "name", "sector").join(rows, "ticker", "left")
    ranked = F.col("sector").isNotNull() & F.col("return_1y").isNotNull()
    by_gain = Window.partitionBy("sector", ranked).orderBy(F.desc("return_1y"))  # one row per listing
    columns = ["ticker", "name", "sector", "last_date", "last_close", "low_1y", "high_1y", "mean_traded_value", "volatility_1y", "return_1y"]
    publish_table(rows.select(*columns, F.when(ranked, F.rank().over(by_gain)).cast("long").alias("sector_rank")), ws.database, FACTSHEET, ws.path(FACTSHEET))
    return read_metric_table(bars.sparkSession, ws.database, FACTSHEET)


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_publish_trusted_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The end-of-day run in a fresh workspace."""
    return publish_trusted_metrics(read_price_bars(spark, tables), read_bar_updates(spark, tables), read_listings(spark, tables), new_workspace(spark))


def run_ticker_factsheet(spark: SparkSession, tables: str) -> DataFrame:
    """The quote page table over trusted bars."""
    return ticker_factsheet(run_trusted_bars(spark, tables), read_listings(spark, tables), new_workspace(spark))
