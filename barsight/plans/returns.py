"""Return analytics over the bar series.

Every query here starts from the complete simple or log returns of
:mod:`barsight.operators.series` (previous close taken before incomplete rows
are dropped; repeated rows are their own steps).  Aggregates read the weighted
steps directly; queries that need individual rows expand them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsight.functions.columns import as_percent, value_present
from barsight.operators.joins import join_small
from barsight.operators.moments import step_count, step_mean, step_stddev
from barsight.operators.series import (
    FIRST_STEP,
    WEIGHT,
    complete_bars,
    expand_positions,
    expand_steps,
    log_daily_returns,
    log_return_steps,
    previous_close,
    series_positions,
    simple_daily_returns,
    simple_return_steps,
    traded_value,
)
from barsight.plans import metrics as M
from barsight.sources.catalog import checkpoint_root, stage_table
from barsight.sources.tables import read_listings, read_price_bars

# Buckets of the return histogram: whole percents, clamped to this range.
HISTOGRAM_LIMIT = 20
# Rows per block of a series when rolling windows are computed.
ROLLING_BLOCK = 4096
EWMA_DECAY = 0.94


# ---------------------------------------------------------------------------
# Per ticker


def ticker_return_summary(bars: DataFrame) -> DataFrame:
    """Per ticker: n_returns, first_date, last_date, mean_return, min_return, max_return."""
    r = F.col("daily_return")
    return simple_return_steps(bars).groupBy("ticker").agg(
        step_count().alias("n_returns"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        step_mean(r).alias("mean_return"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )


def cumulative_return_by_ticker(bars: DataFrame) -> DataFrame:
    """Per ticker: n_returns and the compounded return, product of (1 + r) minus 1.

    Repeat steps have a return of zero, so they add a factor of one.
    """
    return simple_return_steps(bars).groupBy("ticker").agg(
        step_count().alias("n_returns"),
        (F.product(1 + F.col("daily_return")) - 1).alias("cumulative_return"),
    )


def yearly_volatility(bars: DataFrame) -> DataFrame:
    """Per ticker and calendar year of the return's date: n_returns and volatility in percent."""
    return (
        log_return_steps(bars)
        .groupBy("ticker", F.year("Date").cast("int").alias("year"))
        .agg(
            step_count().alias("n_returns"),
            as_percent(step_stddev("daily_return")).alias("volatility"),
        )
    )


def max_drawdown_by_ticker(bars: DataFrame) -> DataFrame:
    """Per ticker: usable bars and the largest peak-to-trough fall of the close.

    Usable rows have a date and a positive close.  A row's running peak is the
    largest close at or before it; within one date rows run in ascending close,
    so the peak of a row is the larger of its own close and the highest close
    of earlier dates.  The deepest drawdown of a date is therefore at its lowest
    close.  The running maximum runs over one summary row per ticker and date.
    """
    usable = bars.where(
        F.col("Date").isNotNull() & value_present(F.col("close")) & (F.col("close") > 0)
    )
    days = usable.groupBy("ticker", "Date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("close").alias("low_close"),
        F.max("close").alias("high_close"),
    )
    earlier = Window.partitionBy("ticker").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("prior_peak", F.max("high_close").over(earlier))
    peak = F.greatest(F.coalesce(F.col("prior_peak"), F.col("low_close")), F.col("low_close"))
    return days.groupBy("ticker").agg(
        F.sum("n").alias("n_bars"),
        F.min(F.col("low_close") / peak - 1).alias("max_drawdown"),
    )


def month_closes(bars: DataFrame) -> DataFrame:
    """Per ticker and month the positive close of its latest row, ties by the larger close."""
    usable = bars.where(
        F.col("Date").isNotNull() & value_present(F.col("close")) & (F.col("close") > 0)
    )
    return usable.groupBy("ticker", F.trunc("Date", "month").alias("month")).agg(
        F.max_by("close", F.struct("Date", "close")).alias("month_close")
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Per ticker and month: the month's last close and its return on the previous traded month.

    A ticker's first month has no return and is absent.
    """
    months = month_closes(bars)
    prev = F.lag("month_close").over(Window.partitionBy("ticker").orderBy("month"))
    return (
        months.withColumn("prev_close", prev)
        .where(F.col("prev_close").isNotNull())
        .select("ticker", "month", "month_close", (F.col("month_close") / F.col("prev_close") - 1).alias("monthly_return"))
    )


def ewma_volatility(bars: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Per ticker: exponentially weighted volatility of log returns as of its last bar.

    ``v1 = r1^2`` and ``vt = decay * v(t-1) + (1 - decay) * rt^2`` unrolls to a
    weighted sum: with T returns, ``vT = decay^(T-1) r1^2 + sum over t >= 2 of
    (1 - decay) decay^(T-t) rt^2``.  Each return's position t in its series is
    computed by :func:`series_positions`, so the sum is an ordinary aggregate.
    Repeat steps carry zero returns and only shift positions.
    """
    steps = series_positions(log_return_steps(bars))
    t = F.col("_pos_end")
    n = F.col("_series_len")
    r2 = F.col("daily_return") * F.col("daily_return")
    coef = F.when(t == 1, F.pow(F.lit(decay), n - 1)).otherwise(
        F.lit(1 - decay) * F.pow(F.lit(decay), n - t)
    )
    contrib = F.when(F.col(FIRST_STEP), coef * r2).otherwise(F.lit(0.0))
    return steps.groupBy("ticker").agg(
        F.max("_series_len").alias("n_returns"),
        F.max("Date").alias("last_date"),
        (F.sqrt(F.sum(contrib)) * 100).alias("ewma_volatility"),
    )


def _rolling_stddev(rows: DataFrame, size: int, block: int = ROLLING_BLOCK) -> DataFrame:
    """Sample stddev of ``daily_return`` over each row and its ``size - 1`` predecessors.

    Rows carry their 1-based series position ``_pos``.  The series is cut into
    blocks of ``block`` positions; each block also receives the last
    ``size - 1`` rows of the block before it as context, so every window lies
    inside one block and no window group exceeds ``block + size - 1`` rows.
    """
    b = F.floor((F.col("_pos") - 1) / block)
    tail = ((F.col("_pos") - 1) % block) >= (block - (size - 1))
    homes = F.when(tail, F.array(F.struct(b.alias("_blk"), F.lit(False).alias("_ctx")),
                                 F.struct((b + 1).alias("_blk"), F.lit(True).alias("_ctx")))
                   ).otherwise(F.array(F.struct(b.alias("_blk"), F.lit(False).alias("_ctx"))))
    placed = rows.select("*", F.inline(homes))
    frame = Window.partitionBy("ticker", "_blk").orderBy("_pos").rowsBetween(-(size - 1), 0)
    return (
        placed.withColumn("_sd", F.stddev_samp("daily_return").over(frame))
        .where(~F.col("_ctx") & (F.col("_pos") >= size))
        .drop("_blk", "_ctx")
    )


def rolling_volatility_20(bars: DataFrame) -> DataFrame:
    """Per ticker and bar: stddev of the latest 20 log returns, in percent, unrounded.

    Rows with fewer than 19 predecessors in their series are absent; repeated
    bars give repeated rows.
    """
    rows = expand_positions(series_positions(log_return_steps(bars)))
    out = _rolling_stddev(rows, 20)
    return out.select("ticker", "Date", (F.col("_sd") * 100).alias("volatility_20"))


def volatility_forecast_model(bars: DataFrame, size: int = 20) -> DataFrame:
    """Least-squares line predicting the next 20 returns' volatility from the last 20.

    A sample is a row at position t >= 20 of a series with at least t + 20
    rows: x is the rolling volatility ending at t, y the one ending at t + 20
    (the next 20 returns).  Output: n_samples, intercept, slope, r2.  The
    rolling volatilities are materialised once in the checkpoint folder, the
    pairs are matched by an equi-join on (ticker, position) of that table with
    itself, and the fit is one global aggregate.
    """
    checkpoint_root(bars.sparkSession)
    rows = expand_positions(series_positions(log_return_steps(bars)))
    vol = _rolling_stddev(rows, size).select(
        "ticker", "_pos", "_series_len", (F.col("_sd") * 100).alias("v")
    ).checkpoint()
    x = vol.where(F.col("_pos") + size <= F.col("_series_len")).select(
        "ticker", (F.col("_pos") + size).alias("_target"), F.col("v").alias("x")
    )
    y = vol.select("ticker", F.col("_pos").alias("_target"), F.col("v").alias("y"))
    pairs = x.join(y, ["ticker", "_target"], "inner")
    fit = pairs.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_samp("x", "y").alias("cxy"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
    )
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    r2 = F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))
    return fit.select(
        "n_samples",
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        slope.alias("slope"),
        r2.alias("r2"),
    )


# ---------------------------------------------------------------------------
# Per date


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per date: how many complete returns rose, fell or stayed flat."""
    r = F.col("daily_return")
    w = F.col(WEIGHT)

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("long")

    return (
        simple_return_steps(bars)
        .groupBy("Date")
        .agg(count_if(r > 0).alias("advancers"), count_if(r < 0).alias("decliners"), count_if(r == 0).alias("unchanged"))
        .select(F.col("Date").alias("date"), "advancers", "decliners", "unchanged")
    )


def return_histogram(bars: DataFrame, limit: int = HISTOGRAM_LIMIT) -> DataFrame:
    """Complete returns per whole-percent bucket, clamped to [-limit, limit]."""
    bucket = F.least(F.greatest(F.floor(F.col("daily_return") * 100), F.lit(-limit)), F.lit(limit))
    return (
        simple_return_steps(bars)
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(step_count().alias("n_returns"))
    )


def value_weighted_return(bars: DataFrame) -> DataFrame:
    """Per date: the equal-weighted mean return and the mean weighted by close * volume."""
    tv = F.col("close").cast("double") * F.col("volume").cast("double")
    w = F.col(WEIGHT)
    steps = simple_return_steps(bars)
    return (
        steps.groupBy("Date")
        .agg(
            step_mean("daily_return").alias("equal_weighted"),
            F.sum(F.col("daily_return") * tv * w).alias("_num"),
            F.sum(tv * w).alias("_den"),
        )
        .select(
            F.col("Date").alias("date"),
            "equal_weighted",
            F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("value_weighted"),
        )
    )


def median_return_by_date(bars: DataFrame) -> DataFrame:
    """Per date: n_returns and the exact median return (mean of the middle two when even).

    Returns are first counted per (date, value), which collapses repeats and equal
    values before the shuffle.  Counts per range of values tell which range holds
    the middle, and only that range's values are put in order, so no task sorts all
    returns of a date.
    """
    size = F.abs("daily_return")
    step = F.floor(F.signum("daily_return") * F.log1p(size * 1000) * 64)  # ascends with the return
    values = simple_return_steps(bars).groupBy("Date", "daily_return").agg(F.sum(WEIGHT).alias("n")).withColumn("_step", step)
    ranges = values.groupBy("Date", "_step").agg(F.sum("n").alias("_in"))
    up_to = Window.partitionBy("Date").orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_before", F.sum("_in").over(up_to) - F.col("_in")).withColumn("_total", F.sum("_in").over(Window.partitionBy("Date")))
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2) + 1
    middle = ranges.where((F.col("_before") < hi_rank) & (lo_rank <= F.col("_before") + F.col("_in"))).drop("_in")
    running = Window.partitionBy("Date", "_step").orderBy("daily_return").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = values.join(middle, ["Date", "_step"]).withColumn("_upto", F.col("_before") + F.sum("n").over(running))

    def covers(rank):
        return (F.col("_upto") - F.col("n") < rank) & (rank <= F.col("_upto"))

    picked = near.groupBy("Date").agg(
        F.max("_total").alias("n_returns"),
        F.max(F.when(covers(lo_rank), F.col("daily_return"))).alias("_lo"),
        F.max(F.when(covers(hi_rank), F.col("daily_return"))).alias("_hi"),
    )
    return picked.select(
        F.col("Date").alias("date"), "n_returns", ((F.col("_lo") + F.col("_hi")) / 2).alias("median_return")
    )


def approx_median_return_by_date(bars: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per date: n_returns and approximate quartiles (q25, q50, q75) of the returns.

    Uses Spark's percentile sketch: each quantile is a return of that date whose
    rank is within n / ``accuracy`` of the exact rank, with memory bounded per
    date whatever its size.
    """
    rows = expand_steps(simple_return_steps(bars).select("Date", "daily_return", WEIGHT, FIRST_STEP))
    qs = F.percentile_approx("daily_return", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("Date")
        .agg(F.count(F.lit(1)).alias("n_returns"), qs.alias("_q"))
        .select(
            F.col("Date").alias("date"),
            "n_returns",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_distinct_tickers_by_date(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: n_rows and an estimate of the distinct tickers (HyperLogLog++)."""
    return (
        bars.where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("ticker", rsd).alias("approx_tickers"),
        )
        .select(F.col("Date").alias("date"), "n_rows", "approx_tickers")
    )


def top_movers_by_date(bars: DataFrame, k: int = 5, spread: int = 16) -> DataFrame:
    """Per date: the k largest gains and k largest losses, ties by ticker.

    Identical rows tie, so a repeated bar needs at most k copies.  The ranking
    runs in two rounds: first within (date, ticker hash bucket), keeping k rows
    per bucket and side, then within the date over at most ``spread * k`` rows,
    so a date with very many tickers is ranked by many tasks.
    """
    steps = simple_return_steps(bars).select("ticker", "Date", "daily_return", WEIGHT)
    rows = steps.select(
        "ticker", "Date", "daily_return",
        F.explode(F.array_repeat(F.lit(0), F.least(F.col(WEIGHT), F.lit(k)).cast("int"))).alias("_c"),
    ).drop("_c")
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("ticker"), F.lit(spread)))
    sides = []
    for side, order in (("gainer", F.col("daily_return").desc()), ("loser", F.col("daily_return").asc())):
        by = [order, F.col("ticker").asc()]
        first = rows.withColumn("_r", F.row_number().over(Window.partitionBy("Date", "_bucket").orderBy(*by)))
        first = first.where(F.col("_r") <= k)
        ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("Date").orderBy(*by)))
        sides.append(
            ranked.where(F.col("rank") <= k).select(
                F.col("Date").alias("date"), F.lit(side).alias("side"), F.col("rank").cast("int").alias("rank"),
                "ticker", "daily_return",
            )
        )
    return sides[0].unionByName(sides[1])


def _group_mean_return(bars: DataFrame, listings: DataFrame, column: str) -> DataFrame:
    steps = simple_return_steps(bars).select("ticker", "Date", "daily_return", WEIGHT, FIRST_STEP)
    joined = join_small(steps, listings.select("ticker", column), "ticker")
    return (
        joined.groupBy("Date", column)
        .agg(step_count().alias("n_returns"), as_percent(step_mean("daily_return")).alias("average_return"))
        .select(F.col("Date").alias("date"), column, "n_returns", "average_return")
    )


def return_by_sector(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per date and sector (null sector its own group): n_returns and mean return in percent.

    Bars are joined to the security master on the exact ticker; bars without
    a listing are dropped.  The master (one row per ticker) is broadcast after
    a size check.
    """
    return _group_mean_return(bars, listings, "sector")


def return_by_exchange(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per date and exchange: n_returns and mean return in percent."""
    return _group_mean_return(bars, listings, "exchange")


def beta_to_market(bars: DataFrame, min_pairs: int = 20) -> DataFrame:
    """Per ticker with at least ``min_pairs`` returns: beta and correlation to the market.

    The market return of a date is the equal-weighted mean return of all
    tickers that date (one row per date, broadcast after a size check).  beta =
    sample covariance / sample variance of the market return; either is null
    when the variance it divides by is zero.
    """
    market = M.mean_return_by_date(bars).select(F.col("date").alias("Date"), F.col("mean_return").alias("m"))
    market = stage_table(market, "market-returns")
    rows = expand_steps(simple_return_steps(bars).select("ticker", "Date", "daily_return", WEIGHT, FIRST_STEP))
    pairs = join_small(rows, market, "Date")
    stats = pairs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("daily_return", "m").alias("_c"),
        F.var_samp("m").alias("_vm"),
        F.var_samp("daily_return").alias("_vr"),
    )
    return stats.where(F.col("n") >= min_pairs).select(
        "ticker",
        "n",
        F.when(F.col("_vm") > 0, F.col("_c") / F.col("_vm")).alias("beta"),
        F.when((F.col("_vm") > 0) & (F.col("_vr") > 0), F.col("_c") / F.sqrt("_vm") / F.sqrt("_vr")).alias("correlation"),
    )


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def run_previous_close(spark: SparkSession, tables: str) -> DataFrame:
    """Every bar with the previous close of its series."""
    return previous_close(read_price_bars(spark, tables))


def run_simple_daily_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Complete bars with their simple daily return."""
    return simple_daily_returns(read_price_bars(spark, tables))


def run_log_daily_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Complete bars with their log daily return."""
    return log_daily_returns(read_price_bars(spark, tables))


def run_traded_value(spark: SparkSession, tables: str) -> DataFrame:
    """Traded value of every bar."""
    return traded_value(read_price_bars(spark, tables))


def run_complete_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars without a missing value."""
    return complete_bars(read_price_bars(spark, tables))


def run_bar_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of bar rows loaded."""
    return M.row_count(read_price_bars(spark, tables))


def run_mean_return_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Unrounded mean simple return per date."""
    return M.mean_return_by_date(read_price_bars(spark, tables))


def run_mean_traded_value_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Mean traded value per date."""
    return M.mean_traded_value_by_date(read_price_bars(spark, tables))


def run_return_stddev_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Unrounded stddev of log returns per ticker."""
    return M.return_stddev_by_ticker(read_price_bars(spark, tables))


def run_annualized_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Volatility per ticker scaled to 252 trading days."""
    return M.annualized_volatility(read_price_bars(spark, tables))


def run_ticker_return_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per ticker summary of simple returns."""
    return ticker_return_summary(read_price_bars(spark, tables))


def run_cumulative_return_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Compounded return per ticker."""
    return cumulative_return_by_ticker(read_price_bars(spark, tables))


def run_yearly_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Volatility per ticker and year."""
    return yearly_volatility(read_price_bars(spark, tables))


def run_max_drawdown_by_ticker(spark: SparkSession, tables: str) -> DataFrame:
    """Largest fall from a running peak per ticker."""
    return max_drawdown_by_ticker(read_price_bars(spark, tables))


def run_monthly_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Month-over-month returns per ticker."""
    return monthly_returns(read_price_bars(spark, tables))


def run_ewma_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Exponentially weighted volatility per ticker."""
    return ewma_volatility(read_price_bars(spark, tables))


def run_rolling_volatility_20(spark: SparkSession, tables: str) -> DataFrame:
    """20-return rolling volatility per bar."""
    return rolling_volatility_20(read_price_bars(spark, tables))


def run_volatility_forecast_model(spark: SparkSession, tables: str) -> DataFrame:
    """Linear volatility forecast fitted over all tickers."""
    return volatility_forecast_model(read_price_bars(spark, tables))


def run_market_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Advancers, decliners and unchanged per date."""
    return market_breadth(read_price_bars(spark, tables))


def run_return_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of returns over whole-percent buckets."""
    return return_histogram(read_price_bars(spark, tables))


def run_value_weighted_return(spark: SparkSession, tables: str) -> DataFrame:
    """Equal- and value-weighted mean return per date."""
    return value_weighted_return(read_price_bars(spark, tables))


def run_median_return_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median return per date."""
    return median_return_by_date(read_price_bars(spark, tables))


def run_approx_median_return_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quartiles of the returns per date."""
    return approx_median_return_by_date(read_price_bars(spark, tables))


def run_approx_distinct_tickers_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct tickers per date."""
    return approx_distinct_tickers_by_date(read_price_bars(spark, tables))


def run_top_movers_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Five largest gains and losses per date."""
    return top_movers_by_date(read_price_bars(spark, tables))


def run_return_by_sector(spark: SparkSession, tables: str) -> DataFrame:
    """Mean return per date and sector."""
    return return_by_sector(read_price_bars(spark, tables), read_listings(spark, tables))


def run_return_by_exchange(spark: SparkSession, tables: str) -> DataFrame:
    """Mean return per date and exchange."""
    return return_by_exchange(read_price_bars(spark, tables), read_listings(spark, tables))


def run_beta_to_market(spark: SparkSession, tables: str) -> DataFrame:
    """Beta and correlation of each ticker to the equal-weighted market."""
    return beta_to_market(read_price_bars(spark, tables))

