"""Batch ingest of delivered vendor CSV files and the audits around it.

The ingest job parses every delivered line (see :mod:`barsight.sources.bar_files`),
appends the accepted bars to a bar table and writes the rejected lines with
their reason to a quarantine table.  The audits report per-file counts, header
problems and files delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsight.operators.joins import join_small
from barsight.sources import bar_files as B
from barsight.sources.catalog import Workspace, ensure_database, new_workspace, stage_table
from barsight.sources.tables import read_bar_lines

ACCEPTED_TABLE = "ingested_bars"
QUARANTINE_TABLE = "bar_file_rejects"


def ingest_bar_files(lines: DataFrame, ws: Workspace) -> DataFrame:
    """Append accepted bars to ``ingested_bars`` and rejected lines to ``bar_file_rejects``.

    Lines are parsed once.  Files that a table already has rows of are left out of it,
    so a delivery that is run again, or was interrupted between the two tables, adds
    each file once.  Returns the accepted bars of this delivery: file_path, line_no,
    ticker, Date, close, volume.
    """
    ensure_database(lines.sparkSession, ws.database)
    parsed = stage_table(B.parse_lines(lines), "parsed-lines")
    _append_new_files(B.rejected_lines(parsed), ws, QUARANTINE_TABLE)
    accepted = B.accepted_bars(parsed)
    _append_new_files(accepted, ws, ACCEPTED_TABLE)
    return accepted


def _append_new_files(rows: DataFrame, ws: Workspace, table: str) -> None:
    spark = rows.sparkSession
    if spark.catalog.tableExists(ws.name(table)):
        rows = join_small(rows, spark.table(ws.name(table)).select("file_path").distinct(), "file_path", "left_anti")
    rows.write.mode("append").format("parquet").option("path", ws.path(table)).saveAsTable(ws.name(table))


def run_ingest_bar_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the delivered lines into a fresh workspace; return the accepted bars."""
    return ingest_bar_files(read_bar_lines(spark, tables), new_workspace(spark))


def run_bar_file_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered data line that cannot be read as a bar, with its reason."""
    return B.rejected_lines(B.parse_lines(read_bar_lines(spark, tables)))


def run_bar_file_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Lines read, skipped, accepted and rejected per delivered file."""
    lines = read_bar_lines(spark, tables)
    return B.load_summary(lines, B.parse_lines(lines))


def run_file_header_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Header checks of every delivered file."""
    return B.header_audit(read_bar_lines(spark, tables))


def run_resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of delivered files with identical content."""
    return B.resent_files(read_bar_lines(spark, tables))
