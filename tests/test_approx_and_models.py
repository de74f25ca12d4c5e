"""Queries whose answers are approximate or model fits, checked by their defining properties."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from barsight.plans import analytics as A
from barsight.plans import garch as G
from barsight.plans import returns as R
from barsight.plans import service_log as SL

from helpers import tables_root
from helpers import run_sql

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(tables_root(), FOLDER)


def _distinct_ok(est, exact):
    errors = [abs(e - x) / x for e, x in zip(est, exact) if x > 0]
    assert all(err <= 0.15 for err in errors)
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approx_distinct_tickers(spark, tables):
    got = {str(r.date): (r.n_rows, r.approx_tickers) for r in R.run_approx_distinct_tickers_by_date(spark, tables).collect()}
    exact = run_sql(tables, 'SELECT CAST("Date" AS VARCHAR) d, count(*) n, count(DISTINCT ticker) t FROM price_bars WHERE "Date" IS NOT NULL GROUP BY 1')
    assert len(got) == len(exact)
    assert all(got[d][0] == n for d, n in zip(exact.d, exact.n))
    _distinct_ok([got[d][1] for d in exact.d], list(exact.t))


def test_approx_distinct_clients(spark, tables):
    got = {str(r.day): (r.n_requests, r.approx_clients) for r in SL.run_approx_distinct_clients_by_day(spark, tables).collect()}
    exact = run_sql(tables, "SELECT CAST(CAST(timezone('UTC', received_at) AS DATE) AS VARCHAR) d, count(*) n, count(DISTINCT client_id) c FROM range_requests GROUP BY 1")
    assert len(got) == len(exact)
    assert all(got[d][0] == n for d, n in zip(exact.d, exact.n))
    _distinct_ok([got[d][1] for d in exact.d], list(exact.c))


def _rank_ok(values, q, picked):
    """picked must be one of values with rank within 0.01 * n (at least 1) of q * n."""
    values = sorted(values)
    n = len(values)
    tol = max(1.0, 0.01 * n)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    assert ranks, (picked, q)
    assert min(abs(r - target) for r in ranks) <= tol + 1, (picked, q, target)


def test_approx_return_quartiles(spark, tables):
    got = R.run_approx_median_return_by_date(spark, tables).toPandas()
    rows = R.run_simple_daily_returns(spark, tables).toPandas()
    by_date = {d: list(g.daily_return) for d, g in rows.groupby("Date")}
    assert len(got) == len(by_date)
    for r in got.itertuples():
        vals = by_date[r.date]
        assert r.n_returns == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            _rank_ok(vals, q, v)


def test_latency_percentiles(spark, tables):
    got = SL.run_endpoint_latency_percentiles(spark, tables).toPandas()
    raw = run_sql(tables, "SELECT endpoint, latency_ms FROM range_requests WHERE latency_ms IS NOT NULL")
    for r in got.itertuples():
        vals = list(raw[raw.endpoint == r.endpoint].latency_ms)
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _rank_ok(vals, q, v)


def test_pca_components(spark, tables):
    pc = A.run_return_pca(spark, tables).toPandas()
    shares = pc.groupby("component").explained_variance.first().to_numpy()
    assert np.all(np.diff(shares) <= 1e-12) and 0 < shares.sum() <= 1 + 1e-9
    for _, g in pc.groupby("component"):
        assert math.isclose(float((g.loading ** 2).sum()), 1.0, rel_tol=1e-9)


def test_anomaly_scores_flag_a_spike(spark):
    # Made-up bars for the test: a calm series with one wild bar.
    rows, close = [], 100.0
    for d in range(1, 60):
        close *= math.exp(0.01 * math.sin(d * 1.7))
        day = f"2024-{1 + (d - 1) // 28:02d}-{1 + (d - 1) % 28:02d}"
        rows.append((day, "CALM", close, close * (1.01 + 0.003 * math.cos(d)), close * 0.99, close, int(1000 + 80 * math.cos(d * 2.3))))
    rows.append(("2024-03-10", "CALM", close, close * 3.1, close * 0.99, close * 3.0, 1000))
    df = spark.createDataFrame(rows, "Date string, ticker string, open double, high double, low double, close double, volume bigint")
    df = df.withColumn("Date", df["Date"].cast("date"))
    out = {str(r.Date): r for r in A.bar_anomaly_scores(df).collect()}
    assert len(out) == len(rows)
    assert out["2024-03-10"].flagged
    assert sum(r.flagged for r in out.values()) <= 2


def test_garch_recovers_simulated_parameters(spark):
    # Made-up returns for the test: a simulated GARCH(1,1) path, split into three tickers' worth.
    rng = np.random.default_rng(11)
    omega, alpha, beta = 2e-5, 0.1, 0.85
    s2, closes, close = omega / (1 - alpha - beta), [], 50.0
    for _ in range(2500):
        r = rng.standard_normal() * math.sqrt(s2)
        s2 = omega + alpha * r * r + beta * s2
        close *= math.exp(r)
        closes.append(close)
    import datetime as dt

    start = dt.date(2010, 1, 1)
    rows = [(start + dt.timedelta(days=i), "SIM", c, c, c, c, 100) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "Date date, ticker string, open double, high double, low double, close double, volume bigint")
    fit = G.garch_volatility(df).collect()[0]
    assert fit.n_returns == 2499
    assert abs(fit.alpha - alpha) < 0.05 and abs(fit.beta - beta) < 0.08
    assert fit.next_day_volatility > 0
