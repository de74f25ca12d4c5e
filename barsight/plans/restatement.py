"""How far published returns move after the evening they were first known.

Bars arrive late and get corrected, so the history that a return was computed from
changes afterwards.  The states of all past evenings are replayed together: a row
carries the days on which it was part of the history, and each evening needs that
day's rows and one earlier row per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.operators.series import TIE_ORDER, lag_steps, simple_returns_of
from barsight.plans.feed import BAR_VALUES, SETTLED, average_daily_return_since, bar_version_history, final_bars, last_row_before, merge_settled
from barsight.plans.metrics import average_daily_return_of
from barsight.plans.service_log import utc_day
from barsight.sources.catalog import stage_table
from barsight.sources.tables import BAR_COLUMNS, read_bar_updates, read_price_bars

ALWAYS = "0001-01-01"


def restated_average_returns(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Per date of the feed its average return as first known, as known now, and the change.

    The first value is what ``average_daily_return`` gives over the history as it was
    at the end of that day (UTC), with the settled bars that had arrived by then; the
    second is over the history with all of them.  Either is null where its history
    has no return for the date.  Output: date, first_return, current_return, change.
    """
    dates = updates.where(F.col("Date").isNotNull()).select("Date").distinct()
    start = dates.agg(F.min("Date")).first()[0]
    first = average_daily_return_of(simple_returns_of(lag_steps(_evenings(bars, updates, start), key="evening")).where("Date = as_of")) if start else None
    if first is None:
        return dates.select(F.col("Date").alias("date"), *[F.lit(None).cast("double").alias(c) for c in ("first_return", "current_return", "change")])
    current = average_daily_return_since(merge_settled(bars, final_bars(updates)), start)
    both = dates.select(F.col("Date").alias("date"))
    both = both.join(first.withColumnRenamed("average_return", "first_return"), "date", "left")
    both = both.join(current.withColumnRenamed("average_return", "current_return"), "date", "left")
    return both.withColumn("change", F.round(F.col("current_return") - F.col("first_return"), 4))


def _evenings(bars: DataFrame, updates: DataFrame, start) -> DataFrame:
    """For every date ``as_of`` from ``start`` on: its bars as known that evening, and each ticker's row before them.

    ``evening`` is the series: one ticker on one evening.
    """
    bars = bars.where(F.col("ticker").isNotNull()).select(*BAR_COLUMNS)
    rows = stage_table(_dated_versions(bars, updates, start), "bar-versions")
    known = lambda day: (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))
    today = rows.where(known(F.col("Date"))).select(*BAR_COLUMNS, F.col("Date").alias("as_of"))

    # A date can be an earlier one from the day after it on, or from when it first arrived.
    arrivals = rows.groupBy("ticker", "Date").agg(F.greatest(F.min("since"), F.date_add("Date", 1)).alias("day"))
    asked = today.select("ticker", F.col("as_of").alias("day")).distinct()
    events = arrivals.select("ticker", "day", "Date", F.lit(False).alias("asks")).union(asked.select("ticker", "day", F.lit(None).cast("date"), F.lit(True)))
    so_far = Window.partitionBy("ticker").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = events.withColumn("Date", F.max("Date").over(so_far)).where("asks").select("ticker", F.col("day").alias("as_of"), "Date")

    last = F.max_by(F.struct(*BAR_COLUMNS), F.struct(*TIE_ORDER))
    earlier = before.join(rows, ["ticker", "Date"]).where(known(F.col("as_of"))).groupBy("ticker", "as_of").agg(last.alias("row"))
    oldest = before.where(F.col("Date").isNull()).select("ticker", "as_of").join(last_row_before(bars, start), "ticker")
    rows = today.unionByName(earlier.select("row.*", "as_of")).unionByName(oldest)
    return rows.withColumn("evening", F.struct("ticker", "as_of"))


def _dated_versions(bars: DataFrame, updates: DataFrame, start) -> DataFrame:
    """Bars dated ``start`` or later, with the first evening (``since``) and the first one no longer (``until``) that the history has them."""
    settled = updates.where(F.col("status").isin(*SETTLED) & F.col("ticker").isNotNull() & F.col("received_at").isNotNull())
    versions = bar_version_history(settled).select("ticker", "Date", *BAR_VALUES, utc_day(F.col("valid_from")).alias("since"), utc_day(F.col("valid_to")).alias("until"))
    replaced = versions.groupBy("ticker", "Date").agg(F.min("since").alias("until"))
    delivered = bars.where(F.col("Date") >= F.lit(start)).join(replaced, ["ticker", "Date"], "left")
    rows = versions.select(*BAR_COLUMNS, "since", "until").union(delivered.select(*BAR_COLUMNS, F.lit(ALWAYS).cast("date"), "until"))
    return rows.where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def run_restated_average_returns(spark: SparkSession, tables: str) -> DataFrame:
    """How each date's average return moved since it was first known."""
    return restated_average_returns(read_price_bars(spark, tables), read_bar_updates(spark, tables))
