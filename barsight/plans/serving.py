"""Serving the published metric tables.

The metrics service answers three questions from the published tables: the
average daily returns between two dates, the most valuable day, and the
volatility of every ticker.  Here each is a function over the caller's
``SparkSession`` returning a typed DataFrame; :func:`metric_records` renders a
result as the string-valued records the service returns.  The request log of
the service can be replayed in one batch with :func:`answer_range_requests`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.functions.dates import iso_date_or_null, range_check_reason, validate_date_range
from barsight.operators.joins import join_small
from barsight.operators.relational import between_dates, sort_by_date, top_k
from barsight.plans import metrics as M
from barsight.plans.service_log import utc_day
from barsight.sources.catalog import Workspace, new_workspace, read_metric_table
from barsight.sources.tables import read_price_bars, read_range_requests

RANGE_ENDPOINT = "/metrics/daily-average-return"
WHOLE_TABLE_ENDPOINTS = ("/metrics/most-valuable-day", "/metrics/most-volatile")


def daily_returns_between(
    spark: SparkSession, database: str, from_date: str, to_date: str
) -> DataFrame:
    """Stored average daily returns with ``from_date <= date <= to_date``, oldest first.

    Both bounds must be ``YYYY-MM-DD`` text naming real dates, in order; they
    are checked before anything is read and a bad bound raises ``ValueError``.
    The filter compares the partition column with date literals, so only the
    partitions in range are listed and read.
    """
    table = read_metric_table(spark, database, M.AVERAGE_DAILY_RETURN)
    return sort_by_date(between_dates(table, from_date, to_date).select("date", "average_return"))


def most_valuable_day(spark: SparkSession, database: str) -> DataFrame:
    """The stored row of ``highest_average_traded_value`` (at most one row)."""
    return read_metric_table(spark, database, M.HIGHEST_AVERAGE_TRADED_VALUE).select(
        "date", "average_traded_value"
    )


def most_volatile(spark: SparkSession, database: str, top: int | None = None) -> DataFrame:
    """All stored rows of ``most_volatile_stock``, unranked.

    With ``top=k`` the k most volatile tickers are returned instead, highest
    first (ties by ticker).
    """
    table = read_metric_table(spark, database, M.MOST_VOLATILE_STOCK).select(
        "ticker", "annualized_volatility"
    )
    if top is None:
        return table
    return top_k(table.where("annualized_volatility is not null"), [F.col("annualized_volatility").desc(), F.col("ticker").asc()], top)


def plain_decimal_text(c: Column) -> Column:
    """A double as decimal text without exponent: ``10.0``, ``0.0001``, ``12.5``.

    Spark's text form of a double is the shortest that reads back as the same
    value, but uses an exponent below 1e-3 and from 1e7.  Casting that value to
    a decimal keeps the same digits; trailing zeros are then trimmed, keeping
    at least one digit after the point.  Null stays null.
    """
    as_decimal = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(as_decimal, r"0+$", "")
    plain = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(plain, c.cast("string"))
    )


def metric_records(df: DataFrame) -> DataFrame:
    """Render rows as service records: every value as text, nulls kept.

    Adds ``record``, a JSON object of the row with keys in column order and
    every value a JSON string (null written as JSON null).  Floating columns
    become plain decimal text; other columns their Spark text form.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            text = plain_decimal_text(c.cast("double"))
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    rendered = df.select(*cols)
    record = F.to_json(F.struct(*[F.col(f) for f in rendered.columns]), {"ignoreNullFields": "false"})
    return rendered.withColumn("record", record)


def validate_range_requests(requests: DataFrame) -> DataFrame:
    """Check the bounds of every logged daily-average-return request.

    One row per request to the range endpoint: ``request_id``, ``valid`` and
    ``reason``, the first failed check (``missing_bound``, ``bad_pattern``,
    ``no_such_date``, ``reversed``) or null when valid.
    """
    reason = range_check_reason(F.col("from_date"), F.col("to_date"))
    return (
        requests.where(F.col("endpoint") == RANGE_ENDPOINT)
        .select("request_id", reason.alias("reason"))
        .select("request_id", F.col("reason").isNull().alias("valid"), "reason")
    )


def answer_range_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer every valid logged range request in one batch.

    One row per valid request and stored date in its range: ``request_id``,
    ``date``, ``average_return``.  Each range is first clipped to the stored
    dates, then expanded to its calendar days and equi-joined with the stored
    table on the date.  The stored table has one row per date, so it is small
    by construction; the join broadcasts it only after checking its row count
    and shuffles otherwise.  Work is linear in the size of the answer.
    """
    valid = requests.where(
        (F.col("endpoint") == RANGE_ENDPOINT)
        & range_check_reason(F.col("from_date"), F.col("to_date")).isNull()
    ).select(
        "request_id",
        iso_date_or_null(F.col("from_date")).alias("lo"),
        iso_date_or_null(F.col("to_date")).alias("hi"),
    )
    stored = stored.select("date", "average_return")
    span = stored.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span is None or span["first"] is None:
        return valid.select(
            "request_id",
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("double").alias("average_return"),
        ).limit(0)
    lo = F.greatest(F.col("lo"), F.lit(span["first"]))
    hi = F.least(F.col("hi"), F.lit(span["last"]))
    days = valid.where(lo <= hi).select(
        "request_id", F.explode(F.sequence(lo, hi)).alias("date")
    )
    return join_small(days, stored, "date", max_rows=1_000_000).select(
        "request_id", "date", "average_return"
    )


def query_cache_savings(requests: DataFrame, query_mb: int = 10) -> DataFrame:
    """Billed remote queries that a result cache emptied at midnight (UTC) would save, per day and endpoint.

    A range request still needs a query if an earlier valid range of its day lacks one
    of its dates; any other metric request does if it is the day's first to its
    endpoint.  So each calendar date of a day's ranges is charged to the first
    request that asks for it, and the requests charged at least once need a query.
    Equal ranges are reduced to the first before their dates are listed.  Output: day,
    endpoint, n_requests, n_queries and saved_mb, at ``query_mb`` for each query.
    """
    day, order = utc_day(F.col("received_at")).alias("day"), F.struct("received_at", "request_id")
    valid = requests.where((F.col("endpoint") == RANGE_ENDPOINT) & range_check_reason(F.col("from_date"), F.col("to_date")).isNull())
    ranges = valid.groupBy(day, iso_date_or_null(F.col("from_date")).alias("lo"), iso_date_or_null(F.col("to_date")).alias("hi"))
    ranges = ranges.agg(F.count("*").alias("n"), F.min(order).alias("first"))
    charged = ranges.select("day", "first", F.explode(F.sequence("lo", "hi")).alias("date")).groupBy("day", "date").agg(F.min("first").alias("first"))
    queries = charged.groupBy("day").agg(F.count_distinct("first").alias("n_queries"))
    ranged = ranges.groupBy("day").agg(F.sum("n").alias("n_requests")).join(queries, "day").select("day", F.lit(RANGE_ENDPOINT).alias("endpoint"), "n_requests", "n_queries")
    whole = requests.where(F.col("endpoint").isin(*WHOLE_TABLE_ENDPOINTS)).groupBy(day, "endpoint").agg(F.count("*").alias("n_requests"))
    counts = ranged.unionByName(whole.withColumn("n_queries", F.lit(1).cast("long")))
    return counts.withColumn("saved_mb", query_mb * (F.col("n_requests") - F.col("n_queries")))


# ---------------------------------------------------------------------------
# Entry points over a tables folder


def _published_returns(spark: SparkSession, tables: str) -> tuple[Workspace, DataFrame]:
    ws = new_workspace(spark)
    M.publish_average_daily_return(read_price_bars(spark, tables), ws)
    return ws, read_metric_table(spark, ws.database, M.AVERAGE_DAILY_RETURN)


def run_daily_average_return_range(
    spark: SparkSession, tables: str, from_date: str = "2019-01-02", to_date: str = "2019-06-28"
) -> DataFrame:
    """Publish the return table, then serve the stored rows of one date range."""
    validate_date_range(from_date, to_date)
    ws, _ = _published_returns(spark, tables)
    return daily_returns_between(spark, ws.database, from_date, to_date)


def run_most_valuable_day(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the most valuable day table, then serve it."""
    ws = new_workspace(spark)
    M.publish_highest_average_traded_value(read_price_bars(spark, tables), ws)
    return most_valuable_day(spark, ws.database)


def run_most_volatile(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the volatility table, then serve all of its rows."""
    ws = new_workspace(spark)
    M.publish_most_volatile_stock(read_price_bars(spark, tables), ws)
    return most_volatile(spark, ws.database)


def run_metric_records(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the volatility table and render its rows as service records."""
    return metric_records(run_most_volatile(spark, tables))


def run_validate_range_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the bounds of every logged range request."""
    return validate_range_requests(read_range_requests(spark, tables))


def run_answer_range_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the return table and answer every valid logged range request."""
    _, stored = _published_returns(spark, tables)
    return answer_range_requests(read_range_requests(spark, tables), stored)


def run_query_cache_savings(spark: SparkSession, tables: str) -> DataFrame:
    """What a result cache would have saved on the logged requests."""
    return query_cache_savings(read_range_requests(spark, tables))
