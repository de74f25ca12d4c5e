"""The bar series: previous close, simple and log returns.

A *series* is the rows of one exact ticker string ordered by ``Date`` (a null
date first), ties ordered by close, volume, open, high and low ascending (nulls
first, NaN above every number), then by any other orderable column.  The
previous close of a row is the close of the row before it in its series; the
lag counts rows, not calendar days.

How it scales
-------------
A plain ``lag`` over ``Window.partitionBy("ticker")`` sends a whole ticker to
one task, and exact repeated rows of one bar would all land in the same window
group.  This module avoids both hot spots:

1. **Copies are collapsed first.**  ``groupBy(all columns).count()`` plans as a
   partial aggregate before the shuffle, so any number of identical rows leaves
   each map task as a single row with a copy count.
2. **The lag runs per ticker and year.**  The window is partitioned by
   ``(ticker, calendar year)``, so a long or heavy series spreads over many
   tasks and no window group exceeds one year of distinct bars.  The last close
   of each ticker-year (one row per year of history) is lagged per ticker and
   joined back to the first row of the next year.
3. **Repeats become weighted steps.**  The first copy of a bar steps from the
   previous distinct bar; the other ``n - 1`` copies step from an identical
   bar, so their lag is their own close and their return is exactly zero.  They
   are carried as one *step* row with weight ``n - 1``.  Aggregates read the
   weights (see :mod:`barsight.operators.moments`); row-level outputs expand
   them with :func:`expand_steps`, which splits very heavy rows across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsight.functions.columns import NULL_DAY_KEY, all_present, orderable_columns, value_present
from barsight.sources.catalog import checkpoint_root

TICKER = "ticker"
DATE = "Date"
CLOSE = "close"
# Tie-break order after Date within one ticker's series.
TIE_ORDER = ("close", "volume", "open", "high", "low")

# Internal columns of a steps frame.
WEIGHT = "_w"
FIRST_STEP = "_first_step"
COPIES = "_copies"
SEGMENT = "_segment"
# The ticker in a struct, which is never null: bars without a ticker are a series
# too, and an ordinary join finds them.
SERIES = "_series"

# Rows carrying more repeats than this are expanded in parts spread over tasks.
EXPANSION_CHUNK = 65_536


def series_order(df: DataFrame, key: str = TICKER, date: str = DATE) -> list[str]:
    """Tie-break columns after the date, in the order the series uses them."""
    ties = [c for c in TIE_ORDER if c in df.columns]
    return ties + orderable_columns(df, skip={key, date, *ties})


def collapse_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies in ``_copies``.

    Plans as a partial aggregate before the shuffle, so a heavily repeated row
    never travels as more than one row per map task.  Nulls group together and
    so do NaNs.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def _first_copy_lag(
    versions: DataFrame, key: str, date: str, value: str, ties: list[str]
) -> DataFrame:
    """Attach ``_first_lag``: the value of the previous distinct row of the series.

    The window runs per ticker and calendar year, so no window group holds more
    than one year of one ticker.  The first row of a year takes the last value
    of the ticker's previous year from a per-(ticker, year) summary: at most one
    row per year of history, lagged per ticker and joined back on the same keys.
    """
    year = F.coalesce(F.year(F.col(date)), F.lit(NULL_DAY_KEY))
    v = versions.withColumn(SEGMENT, year).withColumn(SERIES, F.struct(key))
    order = [F.col(date).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ties]
    in_year = Window.partitionBy(SERIES, SEGMENT).orderBy(*order)
    rows = v.select(
        "*",
        F.row_number().over(in_year).alias("_pos"),
        F.lag(value).over(in_year).alias("_prev_in_segment"),
    )
    # Last value of each ticker-year: the largest value on its last date (later
    # tie columns order rows but cannot change which value comes last).  The copy
    # count joins the key only as a final tie-break between identical rows; it
    # keeps this branch on the same pre-aggregated input as the window branch,
    # so Spark computes that shuffle once and reuses it.
    last_key = F.struct(F.col(date), F.col(value), F.col(COPIES))
    ends = v.groupBy(SERIES, SEGMENT).agg(F.max_by(F.col(value), last_key).alias("_segment_last"))
    ends = ends.select(
        SERIES,
        SEGMENT,
        F.lag("_segment_last").over(Window.partitionBy(SERIES).orderBy(SEGMENT)).alias("_prev_segment"),
    )
    joined = rows.join(ends, [SERIES, SEGMENT], "inner")
    first_lag = F.when(F.col("_pos") == 1, F.col("_prev_segment")).otherwise(
        F.col("_prev_in_segment")
    )
    return joined.select(*versions.columns, first_lag.alias("_first_lag"))


def lag_steps(
    bars: DataFrame,
    key: str = TICKER,
    date: str = DATE,
    value: str = CLOSE,
    lag_name: str = "lag_close",
) -> DataFrame:
    """Weighted steps of every series: all input columns plus the previous value.

    Output: the input columns, ``lag_name``, ``_w`` (how many input rows the
    step stands for) and ``_first_step`` (false for the repeats of a row, whose
    previous value is their own value).  Expanding each row ``_w`` times gives
    exactly one row per input row.
    """
    ties = series_order(bars, key, date)
    lagged = _first_copy_lag(collapse_copies(bars), key, date, value, ties)
    first = F.struct(
        F.col("_first_lag").alias(lag_name),
        F.lit(1).cast("long").alias(WEIGHT),
        F.lit(True).alias(FIRST_STEP),
    )
    repeat = F.struct(
        F.col(value).alias(lag_name),
        (F.col(COPIES) - 1).alias(WEIGHT),
        F.lit(False).alias(FIRST_STEP),
    )
    both = F.when(F.col(COPIES) > 1, F.array(first, repeat)).otherwise(F.array(first))
    return lagged.select(*bars.columns, F.inline(both))


def expand_steps(steps: DataFrame, chunk: int = EXPANSION_CHUNK, index: str | None = None) -> DataFrame:
    """One row per input row: repeat each step row ``_w`` times.

    Rows with at most ``chunk`` repeats are expanded in place.  Heavier rows are
    first cut into parts of ``chunk`` repeats, the parts are hash-distributed
    across tasks, and only then expanded, so one heavily repeated bar never
    makes a single task emit all of its copies.  With ``index`` set, each copy
    also gets its 0-based number within its step in that column.
    """
    cols = [c for c in steps.columns if c not in (WEIGHT, FIRST_STEP)]
    w = F.col(WEIGHT)
    light = steps.where(w <= chunk).select(
        *cols, F.posexplode(F.array_repeat(F.lit(0), w.cast("int"))).alias("_k", "_copy")
    )
    parts = steps.where(w > chunk).select(
        *cols,
        w.alias("_total"),
        F.explode(F.sequence(F.lit(0), F.floor((w - 1) / chunk).cast("int"))).alias("_part"),
    )
    spread = parts.repartition("_part", *cols[:2])
    size = F.least(F.lit(chunk), F.col("_total") - F.col("_part") * F.lit(chunk))
    heavy = spread.select(
        *cols,
        "_part",
        F.posexplode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_k", "_copy"),
    ).withColumn("_k", F.col("_k") + F.col("_part") * F.lit(chunk)).drop("_part")
    out = light.unionByName(heavy).drop("_copy")
    if index is None:
        return out.drop("_k")
    return out.withColumnRenamed("_k", index)


def _complete(steps: DataFrame, extra: list[str]) -> Column:
    base = [c for c in steps.columns if c not in (WEIGHT, FIRST_STEP, *extra)]
    cond = all_present(steps, base)
    for name in extra:
        cond = cond & value_present(F.col(name))
    return cond


def simple_returns_of(steps: DataFrame) -> DataFrame:
    """Complete simple-return steps from lag steps (see :func:`simple_return_steps`)."""
    steps = steps.withColumn("daily_return", F.try_divide(F.col(CLOSE), F.col("lag_close")) - 1)
    return steps.where(_complete(steps, ["lag_close", "daily_return"]))


def log_returns_of(steps: DataFrame) -> DataFrame:
    """Complete log-return steps from lag steps (see :func:`log_return_steps`)."""
    ratio = F.try_divide(F.col(CLOSE), F.col("lag_close"))
    steps = steps.withColumn("daily_return", F.when(ratio > 0, F.ln(ratio)))
    return steps.where(_complete(steps, ["lag_close", "daily_return"]))


def simple_return_steps(bars: DataFrame) -> DataFrame:
    """Complete weighted steps with ``daily_return = close / lag_close - 1``.

    The return is null when the previous close is null or zero.  Steps with a
    null or NaN in any column (input columns, ``lag_close``, ``daily_return``)
    are dropped; a dropped row's close still serves as the next row's previous
    close, because the lag is taken before the filter.
    """
    return simple_returns_of(lag_steps(bars))


def log_return_steps(bars: DataFrame) -> DataFrame:
    """Complete weighted steps with ``daily_return = ln(close / lag_close)``.

    Null when the previous close is null or zero or the ratio is not positive,
    so zero and negative prices drop rows that the simple return keeps.
    """
    return log_returns_of(lag_steps(bars))


def previous_close(bars: DataFrame) -> DataFrame:
    """Every bar, repeats included, plus ``lag_close`` from its series."""
    return expand_steps(lag_steps(bars)).select(*bars.columns, "lag_close")


def simple_daily_returns(bars: DataFrame) -> DataFrame:
    """Complete rows with their simple return: ticker, Date, close, lag_close, daily_return."""
    steps = simple_return_steps(bars).select(
        TICKER, DATE, CLOSE, "lag_close", "daily_return", WEIGHT, FIRST_STEP
    )
    return expand_steps(steps)


def log_daily_returns(bars: DataFrame) -> DataFrame:
    """Complete rows with their log return: ticker, Date, close, lag_close, daily_return."""
    steps = log_return_steps(bars).select(
        TICKER, DATE, CLOSE, "lag_close", "daily_return", WEIGHT, FIRST_STEP
    )
    return expand_steps(steps)


def traded_value(bars: DataFrame) -> DataFrame:
    """Per bar: ticker, Date, traded_value = close * volume in double precision."""
    tv = F.col(CLOSE).cast("double") * F.col("volume").cast("double")
    return bars.select(TICKER, DATE, tv.alias("traded_value"))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with no null in any column and no NaN in any floating column."""
    return bars.where(all_present(bars))


def series_positions(
    steps: DataFrame, key: str = TICKER, date: str = DATE, order: list[str] | None = None
) -> DataFrame:
    """Attach each step's place in its series: ``_pos_end`` and ``_series_len``.

    A step standing for ``_w`` rows covers positions ``_pos_end - _w + 1`` to
    ``_pos_end`` (1-based, in series order, a bar's first copy before its
    repeats); ``_series_len`` is the number of rows of the ticker.  The running
    count is taken per ticker and year, and each year is offset by the rows of
    the ticker's earlier years (one summary row per ticker-year), so no window
    holds more than a year of one ticker.
    """
    order = order or [c for c in TIE_ORDER if c in steps.columns]
    seg = F.coalesce(F.year(F.col(date)), F.lit(NULL_DAY_KEY))
    # Both the running count and the per-year totals read the steps; materialise
    # them once in the checkpoint folder instead of deriving them twice.
    checkpoint_root(steps.sparkSession)
    s = steps.withColumn(SEGMENT, seg).withColumn(SERIES, F.struct(key)).checkpoint()
    sort = (
        [F.col(date).asc_nulls_first()]
        + [F.col(c).asc_nulls_first() for c in order]
        + [F.col(FIRST_STEP).desc()]
    )
    running = Window.partitionBy(SERIES, SEGMENT).orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = s.withColumn("_local_end", F.sum(WEIGHT).over(running))
    per_ticker = Window.partitionBy(SERIES).orderBy(SEGMENT)
    totals = s.groupBy(SERIES, SEGMENT).agg(F.sum(WEIGHT).alias("_seg_rows"))
    totals = totals.select(
        SERIES,
        SEGMENT,
        F.coalesce(
            F.sum("_seg_rows").over(per_ticker.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_seg_rows").over(Window.partitionBy(SERIES)).alias("_series_len"),
    )
    out = s.join(totals, [SERIES, SEGMENT], "inner")
    return out.withColumn("_pos_end", F.col("_offset") + F.col("_local_end")).drop(
        "_offset", "_local_end", SEGMENT, SERIES
    )


def expand_positions(steps: DataFrame, chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Expand positioned steps into rows, each with its own 1-based ``_pos``."""
    keep = steps.withColumn("_pos_start", F.col("_pos_end") - F.col(WEIGHT) + 1).drop("_pos_end")
    rows = expand_steps(keep, chunk, index="_k")
    return rows.withColumn("_pos", F.col("_pos_start") + F.col("_k")).drop("_pos_start", "_k")
