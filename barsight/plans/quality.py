"""Data quality of the delivered bars: defects, duplicates, spellings and calendars.

The bar history arrives dirty: missing values, non-positive prices, exact and
conflicting repeats, ticker spellings that differ only in case or spaces, bars
without a listing and bars dated on days the exchange was closed.  These jobs
measure and separate those rows.  Each is a DataFrame transformation; the
security master and the exchange calendars are small (one row per ticker, one
per exchange holiday) and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import value_present
from barsight.operators.joins import join_small
from barsight.operators.series import COPIES, collapse_copies
from barsight.sources.catalog import Workspace, new_workspace, publish_table, read_metric_table
from barsight.sources.tables import read_listings, read_price_bars, read_trading_days

BAR_COLUMNS = ["ticker", "Date", "open", "high", "low", "close", "volume"]

# Validation rules of a bar, in the order they are checked.
QUARANTINE_RULES = (
    "null_date",
    "missing_close",
    "nonpositive_close",
    "missing_volume",
    "negative_volume",
    "high_below_low",
)


def _high_below_low() -> Column:
    return value_present(F.col("high")) & value_present(F.col("low")) & (F.col("high") < F.col("low"))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Ticker-date pairs delivered more than once, telling exact repeats from conflicts.

    One row per pair with more than one row: ticker, Date, n_rows, n_versions
    (distinct rows; nulls equal, NaN equal) and conflicting (n_versions > 1).
    Copies are collapsed by a partial aggregate before the first shuffle.
    """
    versions = collapse_copies(bars.where(F.col("Date").isNotNull()))
    per_pair = versions.groupBy("ticker", "Date").agg(
        F.sum(COPIES).alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_pair.where(F.col("n_rows") > 1).select(
        "ticker", "Date", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per exact ticker: counts of each kind of defect, repeats included.

    Columns: ticker, n_rows, null_date, missing_close, nonpositive_close,
    null_volume, high_below_low, repeated_rows (rows minus distinct rows).
    """
    versions = collapse_copies(bars)
    n = F.col(COPIES)

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    return versions.groupBy("ticker").agg(
        F.sum(n).alias("n_rows"),
        rows_where(F.col("Date").isNull()).alias("null_date"),
        rows_where(~value_present(F.col("close"))).alias("missing_close"),
        rows_where(F.col("close") <= 0).alias("nonpositive_close"),
        rows_where(F.col("volume").isNull()).alias("null_volume"),
        rows_where(_high_below_low()).alias("high_below_low"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def quarantine_reason() -> Column:
    """The first validation rule a bar breaks, or null for a clean bar."""
    close = F.col("close")
    return (
        F.when(F.col("Date").isNull(), F.lit("null_date"))
        .when(~value_present(close), F.lit("missing_close"))
        .when(close <= 0, F.lit("nonpositive_close"))
        .when(F.col("volume").isNull(), F.lit("missing_volume"))
        .when(F.col("volume") < 0, F.lit("negative_volume"))
        .when(_high_below_low(), F.lit("high_below_low"))
    )


def label_bars(bars: DataFrame) -> DataFrame:
    """Every bar, repeats included, with ``reason``: the first broken rule or null."""
    return bars.withColumn("reason", quarantine_reason())


def quarantine_bad_bars(bars: DataFrame, ws: Workspace) -> DataFrame:
    """Write clean bars and quarantined bars (with their reason) to two tables.

    ``clean_bars`` holds the rows that break no rule, ``quarantined_bars`` the
    others with their reason.  Returns every row with its reason, read back
    from the two tables.
    """
    labelled = label_bars(bars)
    publish_table(labelled.where(F.col("reason").isNull()).drop("reason"), ws.database, "clean_bars", ws.path("clean_bars"))
    publish_table(labelled.where(F.col("reason").isNotNull()), ws.database, "quarantined_bars", ws.path("quarantined_bars"))
    spark = bars.sparkSession
    clean = read_metric_table(spark, ws.database, "clean_bars").withColumn("reason", F.lit(None).cast("string"))
    bad = read_metric_table(spark, ws.database, "quarantined_bars")
    return clean.unionByName(bad)


def dedup_bars(bars: DataFrame) -> DataFrame:
    """One row per exact ticker and date (rows with a null date dropped).

    Of a conflicting pair the row first in series order (close, volume, open,
    high, low ascending) is kept; exact repeats collapse to their one value.
    Plans as a partial aggregate, so repeats are reduced before the shuffle.
    """
    rest = [c for c in bars.columns if c not in ("ticker", "Date")]
    order = [c for c in ("close", "volume", "open", "high", "low") if c in rest]
    rest = order + [c for c in rest if c not in order]
    picked = bars.where(F.col("Date").isNotNull()).groupBy("ticker", "Date").agg(
        F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    )
    return picked.select("ticker", "Date", *[F.col("_row")[c].alias(c) for c in bars.columns if c in rest])


def orphan_tickers(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers in the bars with no listing (exact comparison): ticker, n_rows.

    The anti-join against the broadcast master runs before the aggregation, so
    only orphan rows are counted and shuffled.
    """
    orphans = join_small(bars.select("ticker"), listings.select("ticker"), "ticker", "left_anti")
    return orphans.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))


def ticker_variants(bars: DataFrame) -> DataFrame:
    """Ticker spellings that differ only by case or surrounding spaces.

    canonical = ticker trimmed of spaces and upper-cased.  One row per stored
    spelling whose canonical form is shared by another spelling: canonical,
    ticker, n_rows.  The window runs over one canonical form's spellings.
    """
    per_ticker = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    canonical = F.upper(F.trim(F.col("ticker")))
    per_ticker = per_ticker.withColumn("canonical", canonical)
    shared = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        per_ticker.withColumn("_spellings", shared)
        .where(F.col("_spellings") >= 2)
        .select("canonical", "ticker", "n_rows")
    )


def bars_outside_listing(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars dated before their ticker's listing or on or after its delisting day.

    Bars are joined to the master on the exact ticker (broadcast after a size
    check); bars without a listing or without a date are not reported.  One
    row per such bar, repeats included: ticker, Date, listed_on, delisted_on,
    issue (``before_listing`` or ``after_delisting``).
    """
    joined = join_small(
        bars.where(F.col("Date").isNotNull()).select("ticker", "Date"),
        listings.select("ticker", "listed_on", "delisted_on"),
        "ticker",
    )
    issue = F.when(F.col("Date") < F.col("listed_on"), F.lit("before_listing")).when(
        F.col("delisted_on").isNotNull() & (F.col("Date") >= F.col("delisted_on")), F.lit("after_delisting")
    )
    return joined.select("ticker", "Date", "listed_on", "delisted_on", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def _closed_days(trading_days: DataFrame) -> DataFrame:
    return trading_days.where(F.col("session") == "closed").select("exchange", "day").distinct()


def _is_weekend(c: Column) -> Column:
    # Spark numbers days of the week 1 (Sunday) to 7 (Saturday).
    return F.dayofweek(c).isin(1, 7)


def bars_on_closed_days(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Bars dated on a weekend or on a listed closed day of their exchange.

    Bars are joined to the master on the exact ticker (bars without a listing
    are not reported); one row per joined bar, repeats included: ticker, Date,
    exchange.  Both small tables are broadcast after a size check.
    """
    listed = join_small(bars.select("ticker", "Date"), listings.select("ticker", "exchange"), "ticker")
    closed = _closed_days(trading_days).select("exchange", F.col("day").alias("Date"), F.lit(True).alias("_closed"))
    flagged = join_small(listed, closed, ["exchange", "Date"], "left")
    return flagged.where(_is_weekend(F.col("Date")) | F.col("_closed").isNotNull()).select(
        "ticker", "Date", "exchange"
    )


def expected_trading_days(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Days each listed ticker should trade: ticker, exchange, day.

    Open days are weekdays not listed as closed for the exchange (half days are
    open).  For each listing: open days from ``listed_on`` up to the day before
    ``delisted_on`` (no bound while listed), and never after the latest bar
    date.  Days are generated per listing (output-sized work) and the closed
    days removed with a broadcast anti-join.
    """
    last = bars.agg(F.max("Date").alias("last")).first()["last"]
    if last is None:
        return listings.select("ticker", "exchange", F.lit(None).cast("date").alias("day")).limit(0)
    end = F.least(F.date_sub(F.coalesce(F.col("delisted_on"), F.date_add(F.lit(last), 1)), 1), F.lit(last))
    expected = (
        listings.where(F.col("listed_on") <= end)
        .select("ticker", "exchange", F.explode(F.sequence(F.col("listed_on"), end)).alias("day"))
        .where(~_is_weekend(F.col("day")))
    )
    return join_small(expected, _closed_days(trading_days), ["exchange", "day"], "left_anti")


def _traded_days(bars: DataFrame) -> DataFrame:
    return bars.where(F.col("Date").isNotNull()).select("ticker", F.col("Date").alias("day")).distinct()


def missing_trading_days(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Days a listed ticker should have traded by its exchange calendar but has no bar.

    The expected days (:func:`expected_trading_days`) minus the days with a bar
    of exactly that ticker, by a shuffle anti-join on (ticker, day).  Output:
    ticker, exchange, day.
    """
    expected = expected_trading_days(bars, listings, trading_days)
    return expected.join(_traded_days(bars), ["ticker", "day"], "left_anti").select("ticker", "exchange", "day")


def ticker_coverage_by_year(bars: DataFrame, listings: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Per listed ticker and calendar year: open days, days with a bar, and their ratio.

    Output: ticker, exchange, year, open_days, traded_days (open days with at
    least one bar), coverage = traded_days / open_days.  Bars on closed days
    are not counted.
    """
    expected = expected_trading_days(bars, listings, trading_days)
    traded = _traded_days(bars).withColumn("_traded", F.lit(1))
    marked = expected.join(traded, ["ticker", "day"], "left")
    per_year = marked.groupBy("ticker", "exchange", F.year("day").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("open_days"), F.count("_traded").alias("traded_days")
    )
    return per_year.withColumn("coverage", F.col("traded_days") / F.col("open_days"))


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_duplicate_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated ticker-date pairs and whether they conflict."""
    return duplicate_bars(read_price_bars(spark, tables))


def run_bar_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Defect counts per ticker."""
    return bar_quality_report(read_price_bars(spark, tables))


def run_quarantine_bad_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Split the bars into clean and quarantined tables; return all rows with reasons."""
    return quarantine_bad_bars(read_price_bars(spark, tables), new_workspace(spark))


def run_dedup_bars(spark: SparkSession, tables: str) -> DataFrame:
    """One bar per ticker and date."""
    return dedup_bars(read_price_bars(spark, tables))


def run_orphan_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Bar tickers missing from the security master."""
    return orphan_tickers(read_price_bars(spark, tables), read_listings(spark, tables))


def run_ticker_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings of one ticker that differ by case or spaces."""
    return ticker_variants(read_price_bars(spark, tables))


def run_bars_on_closed_days(spark: SparkSession, tables: str) -> DataFrame:
    """Bars dated on days their exchange was closed."""
    return bars_on_closed_days(
        read_price_bars(spark, tables), read_listings(spark, tables), read_trading_days(spark, tables)
    )


def run_bars_outside_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Bars dated outside their ticker's listing window."""
    return bars_outside_listing(read_price_bars(spark, tables), read_listings(spark, tables))


def run_ticker_coverage_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each listed ticker's open days per year that have a bar."""
    return ticker_coverage_by_year(
        read_price_bars(spark, tables), read_listings(spark, tables), read_trading_days(spark, tables)
    )


def run_missing_trading_days(spark: SparkSession, tables: str) -> DataFrame:
    """Expected trading days without a bar, per listed ticker."""
    return missing_trading_days(
        read_price_bars(spark, tables), read_listings(spark, tables), read_trading_days(spark, tables)
    )
