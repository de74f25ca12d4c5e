"""Filling gaps of the bar history, and hand-worked cases of bars that cannot be scored, fitted or clustered as usual."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from barsight.plans import analytics as A
from barsight.plans import garch as G
from barsight.plans import metrics as M
from barsight.plans.curation import backfill_missing_bars
from barsight.sources.catalog import Workspace

BARS = "ticker string, Date date, open double, high double, low double, close double, volume bigint"
UPDATES = "update_id bigint, " + BARS + ", status string, event_ts timestamp, received_at timestamp"


@pytest.fixture()
def ws(scratch):
    run = uuid.uuid4().hex[:8]
    return Workspace(f"c_{run}", os.path.join(scratch, "curated", run))


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def flat(ticker, date, close, volume=10):
    return (ticker, date if date is None else day(date), close, close, close, close, volume)


def test_backfill_fills_agreed_days_once(spark, ws):
    bars = spark.createDataFrame([flat("A", "2024-01-01", 1.0), flat("A", "2024-01-05", 1.0)], BARS)
    listings = spark.createDataFrame([("A", "X", day("2024-01-01"), None)], "ticker string, exchange string, listed_on date, delisted_on date")
    closed = spark.createDataFrame([], "exchange string, day date, session string")
    offers = [("A", "2024-01-02", 2.0, None), ("A", "2024-01-02", 2.0, None), ("A", "2024-01-03", 2.0, 1), ("A", "2024-01-03", 3.0, 1), ("A", "2024-01-04", float("nan"), 1)]
    offers = spark.createDataFrame([(t, day(d), c, v) for t, d, c, v in offers], "ticker string, Date date, close double, volume bigint")
    got = {str(r.day): (r.n_candidates, r.status, r.close, r.volume) for r in backfill_missing_bars(bars, listings, closed, offers, ws).collect()}
    assert got == {"2024-01-02": (2, "filled", 2.0, None), "2024-01-03": (2, "conflicting", None, None), "2024-01-04": (0, "absent", None, None)}
    assert spark.table(ws.name("bars")).count() == 3
    assert backfill_missing_bars(bars, listings, closed, offers, ws).count() == 2
    assert spark.table(ws.name("bars")).count() == 3


def test_refresh_equals_the_jobs_on_bars_without_a_ticker(spark, ws):
    bars = spark.createDataFrame([flat("A", "2024-01-01", 1.0), flat(None, "2024-01-02", 900.0), flat(None, "2024-01-03", 1.0), flat("A", "2024-01-03", 2.0)], BARS)
    M.refresh_metrics(bars, ws).collect()
    stored = spark.table(ws.name(M.HIGHEST_AVERAGE_TRADED_VALUE)).collect()
    assert [str(r.date) for r in stored] == [str(r.date) for r in M.highest_average_traded_value(bars).collect()] == ["2024-01-02"]


def _series(ticker, closes):
    start = day("2023-01-01")
    return [(ticker, start + dt.timedelta(i), c, c, c, c, 10) for i, c in enumerate(closes)]


def test_clusters_are_all_used_when_tickers_have_equal_features(spark):
    rows = [row for n in range(10) for row in _series(f"T{n}", [1.0 + (i % 2) * (n % 5) for i in range(70)])]
    got = A.kmeans_ticker_clusters(spark.createDataFrame(rows, BARS)).collect()
    assert len(got) == 10 and {r.cluster for r in got} == set(range(8))
    centres = {r.cluster: (r.x1, r.x2) for r in got}
    assert all(centres[r.cluster] == (r.x1, r.x2) for r in got)


def test_jumps_of_flat_tickers_and_missing_closes_are_flagged(spark):
    rows = _series("FLAT", [5.0] * 60 + [50.0]) + [flat("FLAT", None, 5.0), ("FLAT", day("2024-01-01"), 5.0, 5.0, 5.0, None, 10)]
    got = A.bar_anomaly_scores(spark.createDataFrame(rows, BARS)).collect()
    assert len(got) == len(rows)
    assert sorted(str(r.close) for r in got if r.flagged) == ["50.0", "None"]


def test_short_series_and_long_runs_of_one_bar(spark):
    rows = _series("SHORT", [1.0, 2.0, 3.0])
    fit = G.garch_volatility(spark.createDataFrame(rows, BARS)).collect()
    assert [(r.ticker, r.n_returns, r.alpha) for r in fit] == [("SHORT", 2, None)]


def test_a_run_of_zero_returns_counts_like_its_steps():
    import numpy as np

    returns, alpha, beta = np.array([0.02, -0.01, 0.03]), np.array([0.1, 0.05]), np.array([0.8, 0.5])
    whole = G._likelihood(returns, np.array([0, 5000, 0]), 1e-4, alpha, beta)
    steps = np.concatenate([returns[:2], np.zeros(5000), returns[2:]])
    single = G._likelihood(steps, np.zeros(len(steps)), 1e-4, alpha, beta)
    assert np.allclose(whole, single, rtol=1e-9)


def test_a_bar_scores_the_same_however_often_it_came(spark):
    rows = _series("A", [10 + i % 7 / 10 for i in range(80)] + [14.0, 10.5])
    once = {r.Date: r.score for r in A.bar_anomaly_scores(spark.createDataFrame(rows, BARS)).collect()}
    again = A.bar_anomaly_scores(spark.createDataFrame(rows + [rows[-2]] * 5 + rows[3:9], BARS)).collect()
    assert len(again) == len(rows) + 11 and all(r.score == once[r.Date] for r in again)
