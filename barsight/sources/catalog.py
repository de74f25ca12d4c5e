"""Publishing metric tables and reading them back through the catalog.

Metric tables are external Parquet tables: the data lives at an explicit folder
(any Hadoop URI) and the session catalog maps ``database.table`` to it.  Each
publish replaces the whole table, so a rerun after a failed run repairs it and
no stale partition survives.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections import deque
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("barsight")


@dataclass(frozen=True)
class Workspace:
    """Where a run publishes: a catalog database and a root folder for table data."""

    database: str
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"


def new_workspace(spark: SparkSession, prefix: str = "barsight") -> Workspace:
    """A fresh database name and data folder under the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    run = uuid.uuid4().hex[:12]
    return Workspace(f"{prefix}_{run}", f"{warehouse.rstrip('/')}/{prefix}_runs/{run}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data: ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is set as the
    checkpoint directory.  On a cluster that must not be a folder of one machine,
    which is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
        if not sc.master.startswith("local") and configured.startswith(("file:", "/")):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {configured} may be local")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the re-read table.

    Cuts the lineage: later jobs read the staged files instead of recomputing
    (or re-reading) the input, and the files outlive a lost executor.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the catalog database if it is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def dealt_to_writers(df: DataFrame, by: str, large: bool = False) -> DataFrame:
    """The rows with those of one partition value together, ready to be written.

    They are range-partitioned on ``by`` over the cluster's cores: each value is
    written by exactly one task (one file per folder), neighbouring values by the
    same task, and the folders are created by many tasks at once.  Without this,
    adaptive execution would coalesce a small aggregated result into a single task
    that creates every folder in turn.

    Finding the ranges runs the query once more.  Where ``df`` is ``large`` its rows
    are dealt by a hash of ``by`` instead, in one run, and adaptive execution cuts
    what is too much for one task; such a folder gets several files.
    """
    if large:
        return df.hint("rebalance", by)
    return df.repartitionByRange(max(df.sparkSession.sparkContext.defaultParallelism, 1), by)


def publish_partitioned(
    df: DataFrame, database: str, table: str, path: str, by: str = "date", large: bool = False
) -> None:
    """Replace an external Parquet table, one folder per value of ``by``, and register it.

    A static overwrite removes every old partition, including dates that are no
    longer produced.  ``large`` is as for :func:`dealt_to_writers`.
    """
    ensure_database(df.sparkSession, database)
    (
        dealt_to_writers(df, by, large)
        .write.mode("overwrite")
        .format("parquet")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .option("path", path)
        .saveAsTable(f"{database}.{table}")
    )
    log.info("published %s.%s partitioned by %s at %s", database, table, by, path)


def publish_table(df: DataFrame, database: str, table: str, path: str) -> None:
    """Replace an unpartitioned external Parquet table and register it."""
    spark = df.sparkSession
    ensure_database(spark, database)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(
        f"{database}.{table}"
    )
    log.info("published %s.%s at %s", database, table, path)


def publish_single_file(df: DataFrame, database: str, table: str, path: str) -> None:
    """As :func:`publish_table`, written as one data file.

    Only for results of bounded size (a top-k or a single row): ``coalesce(1)``
    makes one task write everything.
    """
    publish_table(df.coalesce(1), database, table, path)


def read_metric_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a published metric table by catalog name."""
    return spark.table(f"{database}.{table}")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    partitioned_by: str | None = None,
) -> DataFrame:
    """Register existing Parquet data at ``path`` as ``database.table`` and read it.

    Data columns and any ``key=value`` partition folders are inferred from the
    files.  For a partitioned table the partition folders are then recovered
    into the catalog; without that step the table would read as empty.
    ``partitioned_by`` names the partition column the caller expects.
    """
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    parts = [c.name for c in spark.catalog.listColumns(f"{database}.{table}") if c.isPartition]
    if partitioned_by is not None and parts != [partitioned_by]:
        raise ValueError(f"{path} is partitioned by {parts}, expected [{partitioned_by!r}]")
    if parts:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def switch_partitions(df: DataFrame, database: str, table: str, path: str, by: str, large: bool = False) -> dict[str, str]:
    """Replace the partitions that ``df`` has rows for by rewriting them elsewhere.

    The rows go to a new folder beside ``path``.  When all are written, the
    catalog's entry of each partition moves there, one step for each.  Readers
    see every partition whole, old or new, and a run that stops halfway loses
    nothing and can be repeated.  Replaced files stay for readers that started
    earlier.  ``by`` must be filled, and the catalog must outlive the session
    for the table to do so.  ``large`` is as for :func:`dealt_to_writers`.
    Returns the new folder of each partition.
    """
    spark = df.sparkSession
    target = f"{path.rstrip('/')}-parts/{uuid.uuid4().hex[:12]}"
    dealt_to_writers(df, by, large).write.partitionBy(by).parquet(target)
    written = [str(r[by]) for r in spark.read.schema(df.schema).parquet(target).select(by).distinct().collect()]
    name = f"`{database}`.`{table}`"
    known = {r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in written:
        place = f"PARTITION ({by} = '{value}')"
        if value in known:
            spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{target}/{by}={value}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {place} LOCATION '{target}/{by}={value}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return {value: f"{target}/{by}={value}" for value in written}


class ReplacedFolders:
    """Removes partition folders that this object saw written and later replaced.

    A job that switches the same partitions again and again would otherwise leave
    a copy for each time.  Replaced folders stay for ``keep_seconds``, for readers
    that started earlier.  Those of other runs are never touched.
    """

    def __init__(self, keep_seconds: float = 3600):
        self.keep_seconds = keep_seconds
        self.current: dict[str, str] = {}
        self.replaced: deque[tuple[float, str]] = deque()

    def switched(self, spark: SparkSession, folders: dict[str, str]) -> None:
        """Take note of the result of :func:`switch_partitions` and remove what has been replaced for long enough."""
        now = time.monotonic()
        self.replaced.extend((now, self.current[value]) for value in folders if value in self.current)
        self.current |= folders
        while self.replaced and now - self.replaced[0][0] >= self.keep_seconds:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.replaced.popleft()[1])
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def overwrite_partitions(df: DataFrame, database: str, table: str, path: str, by: str) -> None:
    """Replace only the partitions of ``database.table`` that ``df`` has rows for.

    Written at the table's folder with a dynamic partition overwrite (other
    partitions are left as they are), then new partition folders are
    recovered into the catalog and cached file listings refreshed.
    """
    spark = df.sparkSession
    writers = max(spark.sparkContext.defaultParallelism, 1)
    (
        df.repartitionByRange(writers, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )
    spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")


def empty_partition(spark: SparkSession, database: str, table: str, by: str, value: str) -> None:
    """Leave one partition of a table without rows, in its folder and in the catalog."""
    others = [f.name for f in spark.table(f"{database}.{table}").schema if f.name != by]
    nothing = ", ".join(f"NULL AS `{name}`" for name in others)
    spark.sql(f"INSERT OVERWRITE TABLE `{database}`.`{table}` PARTITION ({by} = '{value}') SELECT {nothing} WHERE false")
