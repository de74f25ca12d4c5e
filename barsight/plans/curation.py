"""One trusted bar per listed ticker and date, weekly bars over them, and gaps filled from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.functions.columns import value_present
from barsight.operators.joins import join_small
from barsight.plans.feed import merge_into_history
from barsight.plans.quality import missing_trading_days, quarantine_reason
from barsight.sources.bar_files import accepted_bars, parse_lines
from barsight.sources.catalog import Workspace, new_workspace, publish_table, stage_table
from barsight.sources.tables import BAR_COLUMNS, read_bar_lines, read_listings, read_price_bars, read_trading_days

TRUSTED, UNTRUSTED = "trusted_bars", "untrusted_bars"


def with_listing(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``listed``: the listing a bar belongs to, or null.

    That is the listing with exactly its ticker, else the only one that has the
    same letters when spaces around them and case are ignored.
    """
    def letters(column: str) -> F.Column:
        return F.upper(F.trim(F.col(column)))

    exact = listings.select("ticker", F.col("ticker").alias("_exact"))
    alike = listings.groupBy(letters("ticker").alias("_letters")).agg(F.count("*").alias("_n"), F.min("ticker").alias("_alike"))
    found = join_small(bars, exact, "ticker", "left").withColumn("_letters", letters("ticker"))
    found = join_small(found, alike.where("_n = 1").drop("_n"), "_letters", "left")
    return found.select(*bars.columns, F.coalesce("_exact", "_alike").alias("listed"))


def trusted_bars(bars: DataFrame, listings: DataFrame, ws: Workspace) -> DataFrame:
    """Publish the bars to trust as ``trusted_bars`` and the rest as ``untrusted_bars``; return the former.

    A bar is rejected as ``unlisted``, for the first validation rule it breaks, or
    as ``conflicting`` where the good bars of one listing and date differ in any
    value.  Equal ones become one trusted bar under the listing's spelling.  The
    rejected rows keep their repeats and carry their ``reason``.
    """
    labelled = with_listing(bars, listings)
    labelled = labelled.withColumn("reason", F.when(F.col("listed").isNull(), "unlisted").otherwise(quarantine_reason()))
    values = F.struct(*[c for c in bars.columns if c not in ("ticker", "Date")])
    # Equal bars have one smallest and largest value: no day's bars are gathered to compare them.
    days = labelled.where("reason is null").groupBy("listed", "Date").agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    days = stage_table(days.select("listed", "Date", "_least.*", (F.col("_least") != F.col("_most")).alias("_torn")), "bar-days")
    agreed = days.where("not _torn").withColumnRenamed("listed", "ticker").select(*bars.columns)
    publish_table(agreed, ws.database, TRUSTED, ws.path(TRUSTED))
    # Only good bars are in the days, so one pass over all bars finds the rejected ones of both kinds.
    found = labelled.join(days.where("_torn").select("listed", "Date", "_torn"), ["listed", "Date"], "left")
    reason = F.coalesce("reason", F.when(F.col("_torn"), "conflicting"))
    rejected = found.withColumn("reason", reason).where("reason is not null").select(*bars.columns, "reason")
    publish_table(rejected, ws.database, UNTRUSTED, ws.path(UNTRUSTED))
    return bars.sparkSession.table(ws.name(TRUSTED))


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Per ticker and week from Monday: n_days, open, high, low, close and volume.

    Open and close are those of the week's first and last bar, nulls as stored;
    high and low skip missing values.  ``bars`` has one row per ticker and date.
    """
    def present(column: str) -> F.Column:
        return F.when(value_present(F.col(column)), F.col(column))

    return bars.groupBy("ticker", F.trunc("Date", "week").alias("week_start")).agg(
        F.count("*").alias("n_days"),
        F.min_by("open", "Date").alias("open"),
        F.max(present("high")).alias("high"),
        F.min(present("low")).alias("low"),
        F.max_by("close", "Date").alias("close"),
        F.sum("volume").alias("volume"),
    )


def backfill_missing_bars(
    bars: DataFrame, listings: DataFrame, trading_days: DataFrame, delivered: DataFrame, ws: Workspace, table: str = "bars"
) -> DataFrame:
    """Fill open days without a bar from delivered files, in the workspace's bar table; return every gap.

    ``delivered`` has ticker, Date, close and volume.  A gap is ``filled`` when all
    delivered bars with a positive close agree, ``conflicting`` when they don't and
    ``absent`` without any.  Output: ticker, exchange, day, n_candidates, status,
    close, volume.  The table starts as ``bars``; a second run finds the filled days
    in it and adds nothing.
    """
    spark = bars.sparkSession
    history = spark.table(ws.name(table)) if spark.catalog.tableExists(ws.name(table)) else bars
    gaps = missing_trading_days(history, listings, trading_days)
    usable = delivered.where(value_present(F.col("close")) & (F.col("close") > 0)).withColumnRenamed("Date", "day")
    values = F.struct("close", "volume")
    offers = usable.groupBy("ticker", "day").agg(F.count("*").alias("n"), F.min(values).alias("least"), F.max(values).alias("most"))
    status = F.when(F.col("n").isNull(), "absent").when(F.col("least") == F.col("most"), "filled").otherwise("conflicting")
    found = gaps.join(offers, ["ticker", "day"], "left").withColumn("status", status)
    agreed = F.when(F.col("status") == "filled", F.col("least"))
    report = stage_table(
        found.select("ticker", "exchange", "day", F.coalesce("n", F.lit(0)).alias("n_candidates"), "status", agreed["close"].alias("close"), agreed["volume"].alias("volume")),
        "bar-gaps",
    )
    filled = report.where("status = 'filled'").withColumnRenamed("day", "Date")
    missing = [F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")]
    merge_into_history(bars, filled.select("ticker", "Date", "close", "volume", *missing), ws, table)
    return report


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_trusted_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the trusted and the rejected bars in a fresh workspace; return the trusted ones."""
    return trusted_bars(read_price_bars(spark, tables), read_listings(spark, tables), new_workspace(spark))


def run_weekly_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly bars over the trusted daily ones."""
    return weekly_bars(run_trusted_bars(spark, tables))


def run_backfill_missing_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Fill the history's gaps from the delivered files in a fresh workspace; return the gaps."""
    delivered = accepted_bars(parse_lines(read_bar_lines(spark, tables)))
    return backfill_missing_bars(read_price_bars(spark, tables), read_listings(spark, tables), read_trading_days(spark, tables), delivered, new_workspace(spark))
