"""The skew-handling paths of the series code, forced with small chunk and block sizes."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from barsight.operators.series import (
    expand_positions,
    expand_steps,
    lag_steps,
    log_return_steps,
    series_positions,
)
from barsight.plans.returns import _rolling_stddev, median_return_by_date

SCHEMA = "ticker string, Date date, open double, high double, low double, close double, volume bigint"


def bars_with_copies(spark, copies=11):
    # Made-up bars for the test: one bar repeated many times inside a short series.
    day = dt.date(2024, 1, 1)
    rows = [("H", day + dt.timedelta(days=i), 1.0, 2.0, 0.5, 10.0 + i, 5) for i in range(6)]
    rows += [("H", day + dt.timedelta(days=3), 1.0, 2.0, 0.5, 13.0, 5)] * (copies - 1)
    return spark.createDataFrame(rows, SCHEMA), len(rows)


def test_heavy_rows_expand_in_parts(spark):
    bars, n = bars_with_copies(spark)
    steps = lag_steps(bars)
    out = expand_steps(steps, chunk=3, index="_k").collect()
    assert len(out) == n
    repeats = sorted(r._k for r in out if r.Date == dt.date(2024, 1, 4) and r.lag_close == 13.0)
    assert repeats == list(range(10))


def test_positions_are_a_permutation(spark):
    bars, n = bars_with_copies(spark)
    steps = series_positions(lag_steps(bars).withColumn("daily_return", F.lit(0.0)))
    rows = expand_positions(steps, chunk=4).collect()
    assert sorted(r._pos for r in rows) == list(range(1, n + 1))
    assert {r._series_len for r in rows} == {n}


def test_rolling_window_crosses_blocks(spark):
    # Made-up series for the test: 40 bars with varying closes, in blocks of 8 positions.
    day = dt.date(2023, 12, 20)
    closes = [20 + 3 * math.sin(i) + i * 0.1 for i in range(40)]
    rows = [("R", day + dt.timedelta(days=i), 1.0, 2.0, 0.5, c, 7) for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, SCHEMA)
    positioned = expand_positions(series_positions(log_return_steps(bars)))
    got = {r._pos: r._sd for r in _rolling_stddev(positioned, 5, block=8).collect()}
    returns = [math.log(b / a) for a, b in zip(closes, closes[1:])]
    want = {p: statistics.stdev(returns[p - 5:p]) for p in range(5, len(returns) + 1)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[p], want[p], rel_tol=1e-9) for p in want)


def test_medians_over_many_ranges_of_returns(spark):
    # Made-up closes: each ticker steps from 100 to a close that makes its return known.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    returns = {day: [((i * 37 + n * 11) % 201 - 100) / 10 ** (i % 4 + 2) for i in range(n * 7 + 4)] for n, day in enumerate(days[1:])}
    closes = [(f"{day}-{i}", when, close) for day, own in returns.items() for i, r in enumerate(own) for when, close in ((days[0], 100.0), (day, 100.0 * (1 + r)))]
    rows = [(ticker, when, close, close, close, close, 1) for ticker, when, close in closes if close > 0]
    found = median_return_by_date(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.date for r in found} == set(returns)
    for r in found:
        own = [x for x in returns[r.date] if x > -1]
        assert r.n_returns == len(own) and math.isclose(r.median_return, statistics.median(own), abs_tol=1e-12)
