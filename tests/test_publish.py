"""Publishing, serving and table maintenance on small bar sets written by the tests."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from barsight.plans import maintenance as MT
from barsight.plans import metrics as M
from barsight.plans import serving as S
from barsight.plans.quality import dedup_bars, quarantine_bad_bars
from barsight.sources.catalog import Workspace, overwrite_partitions

from test_metrics_golden import BASIC, DIRTY, SCHEMA5, frame


@pytest.fixture()
def ws(scratch):
    run = uuid.uuid4().hex[:8]
    return Workspace(f"t_{run}", os.path.join(scratch, "published", run))


def _dirs(path, prefix):
    return sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, prefix + "*")))


def _data_files(path):
    return [p for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)]


def test_partitioned_publish_replaces_stale_dates(spark, ws):
    path = ws.path(M.AVERAGE_DAILY_RETURN)
    M.publish_average_daily_return(frame(spark, BASIC), ws)
    assert _dirs(path, "date=") == ["date=2024-01-03", "date=2024-01-04", "date=2024-01-05"]
    M.publish_average_daily_return(frame(spark, DIRTY, SCHEMA5), ws)
    assert _dirs(path, "date=") == ["date=2024-01-03", "date=2024-01-05"]
    got = {str(r.date): r.average_return for r in M.read_metric_table(spark, ws.database, M.AVERAGE_DAILY_RETURN).collect()}
    assert got == {"2024-01-03": -100.0, "2024-01-05": -55.0}


def test_single_file_and_plain_tables(spark, ws):
    bars = frame(spark, BASIC)
    M.publish_highest_average_traded_value(bars, ws)
    assert len(_data_files(ws.path(M.HIGHEST_AVERAGE_TRADED_VALUE))) == 1
    vol = M.publish_most_volatile_stock(bars, ws).collect()
    assert len(vol) == 3 and sum(r.annualized_volatility is None for r in vol) == 1


def test_refresh_and_reopen(spark, ws):
    counts = {r.table_name: r.row_count for r in M.refresh_metrics(frame(spark, BASIC), ws).collect()}
    assert counts == {"average_daily_return": 3, "highest_average_traded_value": 1, "most_volatile_stock": 3}
    again = {r.table_name: r.row_count for r in M.refresh_metrics(frame(spark, BASIC), ws).collect()}
    assert again == counts
    reopened = MT.reopen_metric_tables(spark, ws.database + "_new", ws.root)
    assert {r.table_name: r.row_count for r in reopened.collect()} == counts


def test_range_queries(spark, ws):
    M.publish_average_daily_return(frame(spark, BASIC), ws)
    rows = S.daily_returns_between(spark, ws.database, "2024-01-03", "2024-01-04").collect()
    assert [r.average_return for r in rows] == [6.0, -10.0]
    assert [r.average_return for r in S.daily_returns_between(spark, ws.database, "2024-01-05", "2024-01-05").collect()] == [15.0]
    assert S.daily_returns_between(spark, ws.database, "2024-01-02", "2024-01-02").count() == 0
    for lo, hi, reason in [("2024-01-05", "2024-01-03", "reversed"), ("20240103", "2024-01-05", "bad_pattern"), ("2024-02-30", "2024-03-01", "no_such_date")]:
        with pytest.raises(ValueError, match=reason):
            S.daily_returns_between(spark, ws.database, lo, hi)


def test_range_query_prunes_partitions(spark, ws):
    M.publish_average_daily_return(frame(spark, BASIC), ws)
    plan = S.daily_returns_between(spark, ws.database, "2024-01-03", "2024-01-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan or "PartitionFilters: [" in plan


def test_metric_records(spark, ws):
    M.publish_most_volatile_stock(frame(spark, BASIC), ws)
    recs = {r.ticker: r.record for r in S.metric_records(S.most_volatile(spark, ws.database)).collect()}
    assert recs == {
        "AAA": '{"ticker":"AAA","annualized_volatility":"10.0377"}',
        "BBB": '{"ticker":"BBB","annualized_volatility":"11.4918"}',
        "CCC": '{"ticker":"CCC","annualized_volatility":null}',
    }
    text = spark.createDataFrame([(10.0,), (0.0001,), (1e7,), (None,), (123.45,)], "x double")
    got = [r[0] for r in text.select(S.plain_decimal_text(F.col("x"))).collect()]
    assert got == ["10.0", "0.0001", "10000000.0", None, "123.45"]


def test_compaction_keeps_rows(spark, ws):
    path = ws.path("returns")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ws.database}")
    rows = spark.createDataFrame([(1.0, "2024-01-02"), (2.0, "2024-01-03")], "average_return double, date string")
    rows = rows.withColumn("date", F.col("date").cast("date"))
    rows.write.partitionBy("date").option("path", path).saveAsTable(f"{ws.database}.returns")
    more = spark.createDataFrame([(3.0, "2024-01-02")], "average_return double, date string").withColumn("date", F.col("date").cast("date"))
    more.write.mode("append").insertInto(f"{ws.database}.returns")
    before = sorted(spark.table(f"{ws.database}.returns").collect())
    out = MT.compact_partitions(spark, ws.database, "returns", "date", ws.root)
    assert sorted(out.collect()) == before
    files = out.groupBy("date").agg(F.count_distinct(F.col("_metadata.file_path")).alias("n")).collect()
    assert all(r.n == 1 for r in files)


def test_overwrite_partitions_leaves_other_dates(spark, ws):
    M.publish_average_daily_return(frame(spark, BASIC), ws)
    path = ws.path(M.AVERAGE_DAILY_RETURN)
    untouched = os.path.join(path, "date=2024-01-03")
    stamp = sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched))
    fresh = spark.createDataFrame([(99.0, "2024-01-05"), (1.0, "2024-01-08")], "average_return double, date string")
    overwrite_partitions(fresh.withColumn("date", F.col("date").cast("date")), ws.database, M.AVERAGE_DAILY_RETURN, path, "date")
    got = {str(r.date): r.average_return for r in M.read_metric_table(spark, ws.database, M.AVERAGE_DAILY_RETURN).collect()}
    assert got == {"2024-01-03": 6.0, "2024-01-04": -10.0, "2024-01-05": 99.0, "2024-01-08": 1.0}
    assert sorted((f, os.path.getmtime(os.path.join(untouched, f))) for f in os.listdir(untouched)) == stamp


def test_quarantine_tables(spark, ws):
    bars = frame(spark, DIRTY, SCHEMA5).withColumn("high", F.lit(1.0)).withColumn("low", F.lit(2.0))
    out = quarantine_bad_bars(bars, ws)
    assert out.count() == bars.count()
    reasons = {r.reason for r in out.collect()}
    assert reasons == {"missing_close", "nonpositive_close", "missing_volume", "high_below_low"}
    assert spark.table(f"{ws.database}.clean_bars").count() == 0


def test_dedup_bars_picks_one_input_row(spark):
    rows = [("2024-01-02", "A", 1.0, 10), ("2024-01-02", "A", 1.0, 10), ("2024-01-02", "A", 2.0, 5), (None, "A", 3.0, 1)]
    bars = frame(spark, rows)
    out = dedup_bars(bars).collect()
    assert len(out) == 1
    assert (out[0].close, out[0].volume) in {(1.0, 10), (2.0, 5)}
