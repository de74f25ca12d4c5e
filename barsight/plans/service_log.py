"""Traffic analytics over the request log of the metrics service.

Days are UTC calendar days of ``received_at``.  Distinct callers are counted
exactly where the report is exact and with HyperLogLog++ sketches where an
estimate is enough; percentiles use Spark's bounded-memory quantile sketch.
A caller sending a large share of the traffic is reduced by partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.operators.relational import ranked_top_k
from barsight.sources.tables import read_range_requests


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def requests_per_endpoint_day(requests: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: n_requests, n_clients (exact) and mean_latency_ms."""
    return requests.groupBy("endpoint", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("client_id").alias("n_clients"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def endpoint_latency_percentiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per endpoint: n (exact) and approximate p50, p90, p99 of latency_ms."""
    qs = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        requests.where(F.col("latency_ms").isNotNull())
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
        .select(
            "endpoint",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def top_clients(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k callers sending the most requests: rank, client_id, n_requests, share of all requests."""
    per_client = requests.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_requests"))
    total = requests.agg(F.count(F.lit(1)).alias("total")).first()["total"]
    order = [F.col("n_requests").desc(), F.col("client_id").asc()]
    top = ranked_top_k(per_client, order, k)
    return top.select(
        F.col("rank"),
        "client_id",
        "n_requests",
        (F.col("n_requests") / F.lit(float(total) if total else None)).alias("share"),
    )


def approx_distinct_clients_by_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: n_requests (exact) and an estimate of the distinct callers."""
    return requests.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"),
    )


def run_requests_per_endpoint_day(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traffic per endpoint."""
    return requests_per_endpoint_day(read_range_requests(spark, tables))


def run_endpoint_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Service-time percentiles per endpoint."""
    return endpoint_latency_percentiles(read_range_requests(spark, tables))


def run_top_clients(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest callers."""
    return top_clients(read_range_requests(spark, tables))


def run_approx_distinct_clients_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct callers per UTC day."""
    return approx_distinct_clients_by_day(read_range_requests(spark, tables))
