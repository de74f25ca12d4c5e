"""Small cases whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest

from barsight.plans import returns as R
from barsight.plans.curation import UNTRUSTED, trusted_bars, weekly_bars
from barsight.plans.momentum import momentum_backtest
from barsight.plans.quality import missing_trading_days
from barsight.plans.serving import RANGE_ENDPOINT, answer_range_requests
from barsight.sources.catalog import Workspace

BARS = "ticker string, Date date, open double, high double, low double, close double, volume bigint"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bars(spark, *closes):
    """Bars from (ticker, date, close)."""
    return spark.createDataFrame([(t, day(d), c, c, c, c, 10) for t, d, c in closes], BARS)


def rows(df) -> list[tuple]:
    return sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect())


def test_trusted_bars_keep_one_agreed_bar_and_set_the_rest_aside(spark, scratch):
    ws = Workspace(f"t_{uuid.uuid4().hex[:8]}", os.path.join(scratch, uuid.uuid4().hex))
    given = bars(
        spark,
        ("A", "2024-01-01", 1.0), ("A", "2024-01-01", 1.0), (" a", "2024-01-01", 1.0),
        ("A", "2024-01-02", 1.0), ("A", "2024-01-02", 2.0),
        ("A", "2024-01-03", -1.0), ("A", "2024-01-03", 3.0),
        ("Z", "2024-01-01", 1.0), ("Z", "2024-01-01", 1.0),
    )
    kept = trusted_bars(given, spark.createDataFrame([("A",)], "ticker string"), ws)
    assert rows(kept.select("ticker", "Date", "close")) == [("A", "2024-01-01", 1.0), ("A", "2024-01-03", 3.0)]
    assert rows(spark.table(ws.name(UNTRUSTED)).select("ticker", "Date", "close", "reason")) == [
        ("A", "2024-01-02", 1.0, "conflicting"),
        ("A", "2024-01-02", 2.0, "conflicting"),
        ("A", "2024-01-03", -1.0, "nonpositive_close"),
        ("Z", "2024-01-01", 1.0, "unlisted"),
        ("Z", "2024-01-01", 1.0, "unlisted"),
    ]


def test_weekly_bars_run_from_monday(spark):
    given = [
        ("A", day("2024-01-03"), 5.0, None, 4.0, 6.0, 10),
        ("A", day("2024-01-07"), 7.0, 9.0, 6.5, 8.0, None),
        ("A", day("2024-01-08"), 1.0, 1.0, 1.0, 1.0, 1),
    ]
    assert rows(weekly_bars(spark.createDataFrame(given, BARS))) == [
        ("A", "2024-01-01", 2, 5.0, 9.0, 4.0, 8.0, 10),
        ("A", "2024-01-08", 1, 1.0, 1.0, 1.0, 1.0, 1),
    ]


def test_drawdown_is_measured_from_the_peak_before(spark):
    closes = [10.0, 20.0, 5.0, 30.0, 24.0]
    given = bars(spark, *[("A", f"2024-01-0{i + 1}", c) for i, c in enumerate(closes)], ("UP", "2024-01-01", 1.0), ("UP", "2024-01-02", 2.0))
    assert rows(R.max_drawdown_by_ticker(given)) == [("A", 5, -0.75), ("UP", 2, 0.0)]


def test_monthly_return_spans_months_without_bars(spark):
    given = bars(spark, ("A", "2024-01-05", 10.0), ("A", "2024-01-31", 20.0), ("A", "2024-03-01", 30.0))
    assert rows(R.monthly_returns(given)) == [("A", "2024-03-01", 30.0, 0.5)]


def test_ewma_volatility_weighs_the_latest_return_most(spark):
    given = bars(spark, ("A", "2024-01-01", 1.0), ("A", "2024-01-02", 2.0), ("A", "2024-01-03", 8.0))
    (row,) = R.ewma_volatility(given, decay=0.75).collect()
    want = math.sqrt(0.75 * math.log(2) ** 2 + 0.25 * math.log(4) ** 2) * 100
    assert (row.n_returns, row.last_date) == (2, day("2024-01-03")) and row.ewma_volatility == pytest.approx(want)


def test_top_movers_rank_ties_by_ticker(spark):
    first = [(t, "2024-01-01", 1.0) for t in "ABCD"]
    given = bars(spark, *first, ("D", "2024-01-02", 2.0), ("B", "2024-01-02", 2.0), ("A", "2024-01-02", 0.5), ("C", "2024-01-02", 1.0))
    assert rows(R.top_movers_by_date(given, k=2)) == [
        ("2024-01-02", "gainer", 1, "B", 1.0),
        ("2024-01-02", "gainer", 2, "D", 1.0),
        ("2024-01-02", "loser", 1, "A", -0.5),
        ("2024-01-02", "loser", 2, "C", 0.0),
    ]


def test_beta_of_a_mover_and_of_a_flat_ticker(spark):
    given = bars(spark, *[(t, f"2024-01-0{i + 1}", c) for t, closes in (("A", [1.0, 2.0, 2.0]), ("FLAT", [1.0, 1.0, 1.0])) for i, c in enumerate(closes)])
    mover, flat = sorted(R.beta_to_market(given, min_pairs=2).collect())
    assert (mover.n, mover.beta, mover.correlation) == (2, pytest.approx(2.0), pytest.approx(1.0))
    assert (flat.n, flat.beta, flat.correlation) == (2, 0.0, None)
    assert R.beta_to_market(given, min_pairs=3).count() == 0


def test_momentum_holds_last_years_winner(spark):
    given = bars(
        spark,
        ("A", "2023-01-10", 1.0), ("A", "2024-01-10", 3.0), ("A", "2024-02-10", 6.0),
        ("B", "2023-01-10", 1.0), ("B", "2024-01-10", 2.0), ("B", "2024-02-10", 1.0),
        ("NEW", "2024-01-10", 1.0), ("NEW", "2024-02-10", 9.0),
    )
    assert rows(momentum_backtest(given)) == [("2024-02-01", 2, 1, 1.0, 0.25, 2.0, 1.25)]


def test_missing_days_skip_weekends_and_closed_days(spark):
    listed = "ticker string, exchange string, listed_on date, delisted_on date"
    listings = spark.createDataFrame([("A", "X", day("2024-01-01"), None), ("GONE", "X", day("2024-01-01"), day("2024-01-04"))], listed)
    calendar = spark.createDataFrame([("X", day("2024-01-02"), "closed"), ("X", day("2024-01-03"), "half"), ("Y", day("2024-01-05"), "closed")], "exchange string, day date, session string")
    given = bars(spark, ("A", "2024-01-01", 1.0), ("A", "2024-01-04", 1.0), ("A", "2024-01-08", 1.0), ("GONE", "2024-01-01", 1.0))
    assert rows(missing_trading_days(given, listings, calendar)) == [("A", "X", "2024-01-03"), ("A", "X", "2024-01-05"), ("GONE", "X", "2024-01-03")]


def test_range_requests_are_answered_from_stored_dates_only(spark):
    stored = spark.createDataFrame([(day("2024-01-01"), 0.1), (day("2024-01-03"), 0.3), (day("2024-01-04"), 0.4)], "date date, average_return double")
    asked = [
        (1, RANGE_ENDPOINT, "2023-12-01", "2024-01-01"), (2, RANGE_ENDPOINT, "2024-01-02", "2024-01-04"), (3, RANGE_ENDPOINT, "2024-01-02", "2024-01-02"),
        (4, RANGE_ENDPOINT, "2024-01-04", "2024-01-01"), (5, RANGE_ENDPOINT, "soon", "2024-01-04"), (6, "/other", "2024-01-01", "2024-01-04"),
    ]
    requests = spark.createDataFrame(asked, "request_id bigint, endpoint string, from_date string, to_date string")
    assert rows(answer_range_requests(requests, stored)) == [(1, "2024-01-01", 0.1), (2, "2024-01-03", 0.3), (2, "2024-01-04", 0.4)]
