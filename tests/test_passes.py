"""How often jobs over the whole bar history read it."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from barsight.plans.curation import UNTRUSTED, trusted_bars
from barsight.sources.catalog import Workspace

BARS = "ticker string, Date date, open double, high double, low double, close double, volume bigint"


@pytest.fixture()
def ws(scratch):
    run = uuid.uuid4().hex[:8]
    return Workspace(f"p_{run}", os.path.join(scratch, "passes", run))


def bar(ticker, date, close):
    return (ticker, date and dt.date.fromisoformat(date), close, close, close, close, 10)


def counted(spark, rows):
    """Bars, and an accumulator of how many of them were read in all."""
    read = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows, BARS).mapInArrow(run, BARS), read


def test_bars_are_curated_in_two_passes(spark, ws):
    listings = spark.createDataFrame([("A",), ("B",)], "ticker string")
    good = [bar("A", "2024-01-01", 1.0), bar(" a", "2024-01-01", 1.0), bar("B", "2024-01-01", float("nan"))]
    torn = [bar("B", "2024-01-02", 1.0), bar("b", "2024-01-02", 2.0), bar("b", "2024-01-02", 2.0), bar("B", "2024-01-02", -1.0)]
    odd = [bar("A", None, 1.0), bar("A", None, 1.0), bar("C", "2024-01-02", 1.0), bar(None, None, 1.0)]
    bars, read = counted(spark, good + torn + odd)
    trusted = trusted_bars(bars, listings, ws)
    assert read.value == 2 * len(good + torn + odd)
    assert [tuple(r) for r in trusted.collect()] == [good[0]]
    rejected = [(r.ticker, r.Date and str(r.Date), r.reason) for r in spark.table(ws.name(UNTRUSTED)).collect()]
    assert sorted(rejected, key=str) == sorted(
        [
            ("B", "2024-01-01", "missing_close"),
            ("B", "2024-01-02", "conflicting"),
            *[("b", "2024-01-02", "conflicting")] * 2,
            ("B", "2024-01-02", "nonpositive_close"),
            *[("A", None, "null_date")] * 2,
            ("C", "2024-01-02", "unlisted"),
            (None, None, "unlisted"),
        ],
        key=str,
    )
