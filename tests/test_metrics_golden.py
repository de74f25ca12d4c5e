"""Hand-worked answers of the three metrics on small bar sets, ANSI mode on and off."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from barsight.plans import metrics as M

# Made-up bars for the tests; the expected answers are worked out by hand.
BASIC = [
    ("2024-01-02", "AAA", 100.0, 1000),
    ("2024-01-03", "AAA", 110.0, 1500),
    ("2024-01-04", "AAA", 99.0, 2000),
    ("2024-01-05", "AAA", 99.0, 500),
    ("2024-01-02", "BBB", 50.0, 4000),
    ("2024-01-03", "BBB", 51.0, 3000),
    ("2024-01-05", "BBB", 61.2, 1000),
    ("2024-01-04", "CCC", 20.0, 100),
    ("2024-01-05", "CCC", 25.0, 200),
    ("2024-01-02", "DDD", 10.0, 300),
]

DIRTY = [
    ("2024-01-02", "NUL", 1.0, 10.0, 100),
    ("2024-01-03", "NUL", 1.0, None, 100),
    ("2024-01-04", "NUL", 1.0, 12.0, 100),
    ("2024-01-05", "NUL", 1.0, 15.0, 100),
    ("2024-01-02", "EXT", 1.0, 10.0, 100),
    ("2024-01-03", "EXT", None, 20.0, 100),
    ("2024-01-04", "EXT", 1.0, 30.0, None),
    ("2024-01-05", "EXT", 1.0, 33.0, 100),
    ("2024-01-02", "ZER", 1.0, 10.0, 100),
    ("2024-01-03", "ZER", 1.0, 0.0, 100),
    ("2024-01-04", "ZER", 1.0, 5.0, 100),
    ("2024-01-05", "ZER", 1.0, -5.0, 100),
]

SCHEMA4 = "Date string, ticker string, close double, volume bigint"
SCHEMA5 = "Date string, ticker string, open double, close double, volume bigint"


def frame(spark, rows, schema=SCHEMA4):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("Date", F.col("Date").cast("date"))


def as_map(df, key, value):
    out = {}
    for r in df.collect():
        k = r[key]
        out["null" if k is None else str(k)] = r[value]
    return out


def same(a, b):
    assert a.keys() == b.keys(), (a, b)
    for k in a:
        x, y = a[k], b[k]
        if x is None or y is None:
            assert x is None and y is None, (k, x, y)
        elif math.isnan(x) or math.isnan(y):
            assert math.isnan(x) and math.isnan(y), (k, x, y)
        else:
            assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (k, x, y)


CASES = {
    "basic": (
        BASIC,
        SCHEMA4,
        {"2024-01-03": 6.0, "2024-01-04": -10.0, "2024-01-05": 15.0},
        {"2024-01-03": 159000.0},
        {"AAA": 10.0377, "BBB": 11.4918, "CCC": None},
    ),
    "dirty": (
        DIRTY,
        SCHEMA5,
        {"2024-01-03": -100.0, "2024-01-05": -55.0},
        {"2024-01-05": 1433.3333333333333},
        {"EXT": None, "NUL": None},
    ),
    "duplicates": (
        [("2024-01-02", "DUP", 10.0, 100), ("2024-01-03", "DUP", 40.0, 100), ("2024-01-03", "DUP", 20.0, 100)],
        SCHEMA4,
        {"2024-01-03": 100.0},
        {"2024-01-03": 3000.0},
        {"DUP": 0.0},
    ),
    "tie_overflow": (
        [("2024-01-03", "BIG", 100000.0, 100000), ("2024-01-02", "BIG", 100000.0, 100000)],
        SCHEMA4,
        {"2024-01-03": 0.0},
        {"2024-01-02": 10000000000.0},
        {"BIG": None},
    ),
    "null_date": (
        [(None, "AAA", 10.0, 900), ("2024-01-02", "AAA", 12.0, 100)],
        SCHEMA4,
        {"2024-01-02": 20.0},
        {"null": 9000.0},
        {"AAA": None},
    ),
    "nan": (
        [("2024-01-02", "AAA", 10.0, 100), ("2024-01-03", "AAA", float("nan"), 100), ("2024-01-04", "AAA", 12.0, 100)],
        SCHEMA4,
        {},
        {"2024-01-03": float("nan")},
        {},
    ),
    "empty": ([], SCHEMA4, {}, {}, {}),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_three_metrics(spark, case, ansi):
    rows, schema, q1, q2, q3 = CASES[case]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        bars = frame(spark, rows, schema)
        same(as_map(M.average_daily_return(bars), "date", "average_return"), q1)
        same(as_map(M.highest_average_traded_value(bars), "date", "average_traded_value"), q2)
        same(as_map(M.most_volatile_stock(bars), "ticker", "annualized_volatility"), q3)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_repeated_rows_are_their_own_steps(spark):
    # Three copies of one bar: the two repeats step from an identical bar (return 0).
    rows = [("2024-01-02", "REP", 10.0, 1), ("2024-01-03", "REP", 11.0, 1)] + [("2024-01-04", "REP", 12.1, 1)] * 3
    bars = frame(spark, rows)
    q1 = as_map(M.average_daily_return(bars), "date", "average_return")
    same(q1, {"2024-01-03": 10.0, "2024-01-04": round(10.0 / 3, 4)})
    counts = as_map(M.mean_return_by_date(bars), "date", "n_returns")
    assert counts == {"2024-01-03": 1, "2024-01-04": 3}
    # Log returns 0.1 (twice, ln 1.1) and 0, 0: stddev over four values.
    sd = as_map(M.return_stddev_by_ticker(bars), "ticker", "stddev_return")["REP"]
    xs = [math.log(1.1), math.log(1.1), 0.0, 0.0]
    m = sum(xs) / 4
    expect = math.sqrt(sum((x - m) ** 2 for x in xs) / 3)
    assert math.isclose(sd, expect, rel_tol=1e-12)


def test_year_boundary_lag(spark):
    # The first bar of a year steps from the last bar of the previous year.
    rows = [
        ("2022-12-29", "Y", 10.0, 1),
        ("2022-12-30", "Y", 20.0, 1),
        ("2022-12-30", "Y", 15.0, 1),
        ("2024-01-02", "Y", 30.0, 1),
    ]
    bars = frame(spark, rows)
    q1 = as_map(M.average_daily_return(bars), "date", "average_return")
    # 2022-12-30 steps 10 -> 15 (+50%) and 15 -> 20 (+33.33%); 2024 steps from 20.
    same(q1, {"2022-12-30": round((0.5 + 1 / 3) / 2 * 100, 4), "2024-01-02": 50.0})


def test_row_count(spark):
    bars = frame(spark, BASIC + BASIC[:2])
    assert M.row_count(bars).first()["row_count"] == 12


def test_annualized_scales_by_root_252(spark):
    bars = frame(spark, BASIC)
    got = as_map(M.annualized_volatility(bars), "ticker", "annualized_volatility")
    sd = as_map(M.return_stddev_by_ticker(bars), "ticker", "stddev_return")
    assert got["CCC"] is None
    assert math.isclose(got["AAA"], round(sd["AAA"] * math.sqrt(252) * 100, 4), abs_tol=1e-9)
