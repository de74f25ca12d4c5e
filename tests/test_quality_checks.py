"""Master-data checks on made-up bars and listings."""

from __future__ import annotations

import datetime as dt

from barsight.plans.quality import bars_outside_listing, ticker_variants


def test_bars_outside_listing(spark):
    # Made-up bars and listings for the test.
    bars = spark.createDataFrame(
        [
            ("AAA", dt.date(2020, 1, 2)),
            ("AAA", dt.date(2020, 1, 3)),
            ("AAA", dt.date(2021, 6, 1)),
            ("BBB", dt.date(2019, 12, 31)),
            ("BBB", dt.date(2020, 1, 2)),
            ("ZZZ", dt.date(2020, 1, 2)),
            ("AAA", None),
        ],
        "ticker string, Date date",
    )
    listings = spark.createDataFrame(
        [("AAA", dt.date(2020, 1, 3), dt.date(2021, 6, 1)), ("BBB", dt.date(2020, 1, 1), None)],
        "ticker string, listed_on date, delisted_on date",
    )
    got = {(r.ticker, str(r.Date), r.issue) for r in bars_outside_listing(bars, listings).collect()}
    assert got == {
        ("AAA", "2020-01-02", "before_listing"),
        ("AAA", "2021-06-01", "after_delisting"),
        ("BBB", "2019-12-31", "before_listing"),
    }


def test_ticker_variants(spark):
    # Made-up spellings for the test: case and surrounding spaces differ.
    bars = spark.createDataFrame([("ABC",), ("abc",), (" ABC ",), ("ABC",), ("XYZ",)], "ticker string")
    got = {(r.canonical, r.ticker, r.n_rows) for r in ticker_variants(bars).collect()}
    assert got == {("ABC", "ABC", 2), ("ABC", "abc", 1), ("ABC", " ABC ", 1)}


def test_dedup_bars_on_odd_tables(spark):
    import os

    from pyspark.sql import functions as F

    from barsight.plans.quality import dedup_bars
    from barsight.sources.tables import read_price_bars
    from helpers import tables_root

    bars = read_price_bars(spark, os.path.join(tables_root(), "odd"))
    out = dedup_bars(bars)
    dated = bars.where(F.col("Date").isNotNull())
    assert out.count() == dated.select("ticker", "Date").distinct().count()
    assert out.groupBy("ticker", "Date").count().where(F.col("count") > 1).count() == 0
    # Every kept row is one of the input rows (nulls and NaN compare equal here).
    assert out.exceptAll(dated.distinct()).count() == 0
