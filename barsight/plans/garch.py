"""GARCH(1,1) volatility per ticker.

Model of a ticker's daily log returns r_t (taken as zero-mean):
``sigma2_t = omega + alpha * r_(t-1)^2 + beta * sigma2_(t-1)``, started at the
sample variance.  The fit maximises the Gaussian likelihood with variance
targeting (``omega = var * (1 - alpha - beta)``) over a coarse grid of
(alpha, beta) with ``alpha + beta < 1``, then over finer grids around the best
point; all grid points are evaluated together as numpy vectors.

The recursion is sequential, so each ticker is fitted by one ``applyInPandas``
task over its series.  The task receives the weighted steps (a repeated bar is
one row with a count), so its input is bounded by the ticker's distinct trading
days; the repeats of a bar (zero returns) are stepped through without being
materialised.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.operators.series import FIRST_STEP, WEIGHT, log_return_steps
from barsight.sources.tables import read_price_bars

GARCH_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("n_returns", T.LongType()),
        T.StructField("omega", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("log_likelihood", T.DoubleType()),
        T.StructField("long_run_volatility", T.DoubleType()),
        T.StructField("next_day_volatility", T.DoubleType()),
    ]
)

MIN_RETURNS = 30

# The per-ticker fit runs in Spark's Python workers; ship this module's code
# with the task so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _likelihood(returns: np.ndarray, repeats: np.ndarray, var: float, alpha: np.ndarray, beta: np.ndarray):
    """Log-likelihood of each (alpha, beta) and the next-day variance after the last return."""
    omega = var * (1.0 - alpha - beta)
    sigma2 = np.full(alpha.shape, var)
    ll = np.zeros(alpha.shape)
    prev_r2 = None
    for r, extra in zip(returns, repeats):
        for value, count in ((r, 1), (0.0, int(extra))):
            while count:
                before = sigma2
                if prev_r2 is not None:
                    sigma2 = omega + alpha * prev_r2 + beta * sigma2
                # In a run of zero returns the variance settles; the rest of the run is then one term.
                settled = value == 0 and prev_r2 == 0 and np.allclose(before, sigma2, rtol=1e-12, atol=0)
                times = count if settled else 1
                ll -= 0.5 * times * (math.log(2 * math.pi) + np.log(sigma2) + value * value / sigma2)
                prev_r2 = value * value
                count -= times
    next_var = omega + alpha * (prev_r2 or 0.0) + beta * sigma2
    return ll, next_var


def fit_garch(returns: np.ndarray, repeats: np.ndarray) -> tuple[float, float, float, float, float]:
    """(omega, alpha, beta, log-likelihood, next-day variance) for one series."""
    n = float(len(returns) + repeats.sum())
    var = float((returns * returns).sum() / n)
    if var <= 0:
        return 0.0, 0.0, 0.0, float("nan"), 0.0
    a_lo, a_hi, b_lo, b_hi = 0.0, 0.5, 0.0, 0.995
    best = None
    for _ in range(4):
        a, b = np.meshgrid(np.linspace(a_lo, a_hi, 21), np.linspace(b_lo, b_hi, 21))
        a, b = a.ravel(), b.ravel()
        ok = a + b < 0.999
        a, b = a[ok], b[ok]
        ll, next_var = _likelihood(returns, repeats, var, a, b)
        i = int(np.argmax(ll))
        best = (var * (1 - a[i] - b[i]), float(a[i]), float(b[i]), float(ll[i]), float(next_var[i]))
        da, db = (a_hi - a_lo) / 10, (b_hi - b_lo) / 10
        a_lo, a_hi = max(0.0, best[1] - da), best[1] + da
        b_lo, b_hi = max(0.0, best[2] - db), min(0.999, best[2] + db)
    return best


def _fit_group(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values(["Date", "close", "volume", "open", "high", "low", "_order"])
    returns = np.where(steps[FIRST_STEP].to_numpy(), steps["daily_return"].to_numpy(), 0.0)
    repeats = np.where(steps[FIRST_STEP].to_numpy(), 0, steps[WEIGHT].to_numpy() - 1)
    total = int(len(steps) + repeats.sum())
    ticker = steps["ticker"].iloc[0]
    if total < MIN_RETURNS:
        return pd.DataFrame([{"ticker": ticker, "n_returns": total}], columns=GARCH_SCHEMA.names)
    omega, alpha, beta, ll, next_var = fit_garch(returns, repeats)
    persistence = alpha + beta
    long_run = math.sqrt(omega / (1 - persistence)) * 100 if persistence < 1 and omega > 0 else float("nan")
    return pd.DataFrame(
        [
            {
                "ticker": ticker,
                "n_returns": total,
                "omega": omega,
                "alpha": alpha,
                "beta": beta,
                "log_likelihood": ll,
                "long_run_volatility": long_run,
                "next_day_volatility": math.sqrt(max(next_var, 0.0)) * 100,
            }
        ]
    )


def garch_volatility(bars: DataFrame) -> DataFrame:
    """Per ticker with a log return: GARCH(1,1) parameters and volatility in percent.

    With fewer than 30 returns there is nothing to fit and all but the count is null.
    Columns: ticker, n_returns, omega, alpha, beta, log_likelihood,
    long_run_volatility and next_day_volatility (both in percent per day).
    """
    steps = log_return_steps(bars).select(
        "ticker", "Date", "close", "volume", "open", "high", "low", "daily_return", WEIGHT, FIRST_STEP,
        (~F.col(FIRST_STEP)).cast("int").alias("_order"),
    )
    return steps.groupBy("ticker").applyInPandas(_fit_group, schema=GARCH_SCHEMA)


def run_garch_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """GARCH(1,1) fit per ticker."""
    return garch_volatility(read_price_bars(spark, tables))
