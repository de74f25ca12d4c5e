"""Table maintenance: registering published folders in a new session, and compaction.

A session's catalog does not outlive it.  :func:`reopen_metric_tables`
registers the folders written by the metric jobs as tables again (recovering
the date partitions, without which a partitioned table reads as empty).
:func:`compact_partitions` rewrites the partitions of a table that have
accumulated several data files into one file each, switching each partition
to its new files in one catalog step, so readers see every row throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsight.plans import metrics as M
from barsight.sources.catalog import Workspace, new_workspace, register_table, switch_partitions
from barsight.sources.tables import read_price_bars

PARTITIONED_BY = {M.AVERAGE_DAILY_RETURN: "date"}


def reopen_metric_tables(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Register the three metric folders under ``root`` as tables of ``database``.

    Returns one row per table: table_name and row_count.
    """
    ws = Workspace(database, root)
    for table in M.METRIC_TABLES:
        register_table(spark, database, table, ws.path(table), PARTITIONED_BY.get(table))
    return M.metric_row_counts(spark, ws)


def compact_partitions(spark: SparkSession, database: str, table: str, by: str, root: str) -> DataFrame:
    """Rewrite every partition of ``database.table`` holding several files into one file.

    The files per partition are counted from the data itself
    (the hidden ``_metadata.file_path`` column).  Partitions with more than one file are rewritten
    under ``root`` (one task per partition value, neighbouring values
    together), and each partition's location is then switched to its new
    folder; the old files stay in place for readers that started earlier.
    Returns the table's rows.
    """
    current = spark.table(f"{database}.{table}")
    counts = current.groupBy(by).agg(F.count_distinct(F.col("_metadata.file_path")).alias("_files"))
    crowded = [r[by] for r in counts.where(F.col("_files") > 1).select(by).collect()]
    if crowded:
        switch_partitions(current.where(F.col(by).isin(crowded)), database, table, f"{root.rstrip('/')}/{table}-compacted", by)
    return spark.table(f"{database}.{table}")


def run_reopen_metric_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the metric tables, then register their folders again under a new database name."""
    ws = new_workspace(spark)
    M.refresh_metrics(read_price_bars(spark, tables), ws).collect()
    return reopen_metric_tables(spark, f"{ws.database}_reopened", ws.root)


def run_compact_average_daily_return(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the return table, compact it, and return its rows."""
    ws = new_workspace(spark)
    M.publish_average_daily_return(read_price_bars(spark, tables), ws)
    out = compact_partitions(spark, ws.database, M.AVERAGE_DAILY_RETURN, "date", ws.root)
    return out.select("date", "average_return")
