"""Physical plan shapes of the core jobs: shuffles, pushdown, pruning and no Python evaluation."""

from __future__ import annotations

import os
import re

import pytest

from barsight.plans import metrics as M
from barsight.plans import serving as S
from barsight.sources.catalog import Workspace
from barsight.sources.tables import read_price_bars

from helpers import tables_root


def executed_plan(df) -> str:
    """The final adaptive plan, after running the query itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def bars(spark):
    return read_price_bars(spark, os.path.join(tables_root(), "sf0.001"))


def test_no_python_in_core_metrics(bars):
    for df in (M.average_daily_return(bars), M.highest_average_traded_value(bars), M.most_volatile_stock(bars)):
        plan = planned(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_traded_value_day_reads_three_columns_with_one_shuffle(bars):
    plan = planned(M.highest_average_traded_value(bars))
    assert "ReadSchema: struct<Date:date,close:double,volume:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan


def test_flagship_collapses_copies_before_the_shuffle_and_reuses_it(bars):
    df = M.average_daily_return(bars)
    plan = executed_plan(df)
    assert "partial_count(1)" in plan
    assert "ReusedExchange" in plan
    # collapse, lag window, year summary, per-ticker summary window, date aggregate
    shuffles = re.findall(r"\+- Exchange hashpartitioning", plan)
    assert len(shuffles) <= 5


def test_volatility_plans_as_partial_aggregates(bars):
    plan = planned(M.most_volatile_stock(bars))
    assert "partial_var_samp" in plan or "partial_avg" in plan
    assert "partial_sum" in plan


def test_range_query_prunes_date_partitions(spark, scratch, bars):
    ws = Workspace("plan_check", os.path.join(scratch, "plan_check"))
    M.publish_average_daily_return(bars, ws)
    df = S.daily_returns_between(spark, ws.database, "2019-01-02", "2019-01-31")
    plan = planned(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert "2019-01-02" in plan and "2019-01-31" in plan
    files_read = df.select("date").distinct().count()
    assert files_read <= 31
