"""Randomised bars against a plain-Python implementation of the series rules, and invariances."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsight.operators.series import previous_close
from barsight.plans import metrics as M

SCHEMA = "ticker string, Date date, open double, high double, low double, close double, volume bigint"


def _key(v):
    # Ascending, nulls first, NaN above every number.
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def brute_returns(rows, kind="simple"):
    """(ticker, Date, close, lag, return) of complete rows, following the series rules."""
    out = []
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r[0], []).append(r)
    for series in by_ticker.values():
        series.sort(key=lambda r: (_key(r[1]), _key(r[5]), _key(r[6]), _key(r[2]), _key(r[3]), _key(r[4])))
        for i, r in enumerate(series):
            lag = series[i - 1][5] if i else None
            ret = None
            if lag is not None and r[5] is not None and lag != 0:
                ratio = r[5] / lag
                if kind == "simple":
                    ret = ratio - 1
                elif not math.isnan(ratio) and ratio > 0:
                    ret = math.log(ratio)
                elif math.isnan(ratio):
                    ret = float("nan")
            values = list(r) + [lag, ret]
            if all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values):
                out.append((r[0], r[1], r[5], lag, ret))
    return out


def round_half_up(x, places=4):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


prices = st.one_of(
    st.sampled_from([10.0, 11.0, 12.5, 0.0, -1.0, float("nan")]),
    st.floats(min_value=1, max_value=200, allow_nan=False).map(lambda x: round(x, 2)),
    st.none(),
)
bar = st.tuples(
    st.sampled_from(["AAA", "aaa", "BB ", "007"]),
    st.one_of(st.none(), st.integers(0, 12).map(lambda d: dt.date(2023, 12, 28) + dt.timedelta(days=d))),
    st.sampled_from([1.0, None, 2.0]),
    st.just(5.0),
    st.sampled_from([1.0, 6.0]),
    prices,
    st.sampled_from([100, 200, None]),
)


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(bar, min_size=0, max_size=25), repeat=st.lists(st.integers(0, 24), max_size=6))
def test_series_matches_brute_force(spark, base, repeat):
    rows = list(base) + [base[i] for i in repeat if i < len(base)]
    bars = spark.createDataFrame(rows, SCHEMA)
    want = brute_returns(rows)
    per_date = {}
    for _, d, _, _, r in want:
        per_date.setdefault(d, []).append(r)
    expect = {d: round_half_up(sum(v) / len(v) * 100) for d, v in per_date.items()}
    got = {r.date: r.average_return for r in M.average_daily_return(bars).collect()}
    assert got.keys() == expect.keys()
    for d in expect:
        assert math.isclose(got[d], expect[d], abs_tol=1e-9) or abs(got[d] - expect[d]) <= 1.0001e-4
    lagged = previous_close(bars).collect()
    assert len(lagged) == len(rows)
    logs = brute_returns(rows, "log")
    counts = {}
    for t, *_ in logs:
        counts[t] = counts.get(t, 0) + 1
    got_counts = {r.ticker: r.n_returns for r in M.return_stddev_by_ticker(bars).collect()}
    assert got_counts == counts


def test_scaling_a_ticker_leaves_returns_and_volatility(spark):
    rows = [("X", dt.date(2024, 1, d), 1.0, 2.0, 0.5, 10.0 + d * 0.7 - (d % 3), 10) for d in range(1, 25)]
    rows += [("Y", dt.date(2024, 1, d), 1.0, 2.0, 0.5, 30.0 - d * 0.3 + (d % 4), 10) for d in range(1, 25)]
    bars = spark.createDataFrame(rows, SCHEMA)
    scaled = bars.withColumn("close", F.when(F.col("ticker") == "X", F.col("close") * 7.0).otherwise(F.col("close")))
    a = sorted(M.average_daily_return(bars).collect())
    b = sorted(M.average_daily_return(scaled).collect())
    assert [r.date for r in a] == [r.date for r in b]
    assert all(abs(x.average_return - y.average_return) <= 1e-4 for x, y in zip(a, b))
    va = {r.ticker: r.annualized_volatility for r in M.most_volatile_stock(bars).collect()}
    vb = {r.ticker: r.annualized_volatility for r in M.most_volatile_stock(scaled).collect()}
    assert all(abs(va[k] - vb[k]) <= 1e-4 for k in va)


def test_constant_prices_give_zero(spark):
    rows = [("C", dt.date(2024, 2, d), 1.0, 1.0, 1.0, 42.0, 5) for d in range(1, 20)]
    bars = spark.createDataFrame(rows, SCHEMA)
    assert {r.average_return for r in M.average_daily_return(bars).collect()} == {0.0}
    assert [r.annualized_volatility for r in M.most_volatile_stock(bars).collect()] == [0.0]


def test_partitioning_does_not_change_results(spark):
    rows = [("P" + str(i % 7), dt.date(2024, 3, 1) + dt.timedelta(days=d), 1.0, 2.0, 0.5, 5.0 + (i * d) % 11, 10)
            for i in range(7) for d in range(30)]
    bars = spark.createDataFrame(rows, SCHEMA)
    one = {r.date: r.average_return for r in M.average_daily_return(bars.coalesce(1)).collect()}
    many = {r.date: r.average_return for r in M.average_daily_return(bars.repartition(13)).collect()}
    assert one == many
