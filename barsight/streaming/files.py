"""Continuous ingest of vendor CSV files as they land in a folder.

The stream carries the names of landed files.  Each micro-batch reads the lines
of its files, a large file in several tasks, and parses them with the batch rules
of :mod:`barsight.sources.bar_files`.  Every micro-batch writes its accepted bars
and its rejected lines into a folder named after the batch id, replacing that
folder if the batch is replayed after a restart; the source's checkpoint
records which files were taken, so each file is processed exactly once.

A landed file's name is taken from a ``file_path=<name>`` folder when the
landing area is laid out that way, otherwise from its path below the landing
folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsight.sources import bar_files as B
from barsight.sources.catalog import stage_table

LANDED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, file_path string"


def read_landed_files(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Files arriving in ``landing`` as a stream of their names and paths.

    A micro-batch takes so many new files, or files of so many bytes together, at
    most.  Each batch costs some seconds however little it holds, so many small
    files are taken faster by bytes.  Only one of the two bounds can be set.
    """
    reader = spark.readStream.format("binaryFile").schema(LANDED_SCHEMA).option("recursiveFileLookup", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return B.listed_files(reader.load(landing), landing, named_by="file_path")


def ingest_batch(files: DataFrame, batch_id: int, accepted_root: str, rejected_root: str) -> None:
    """Parse one batch of landed files and write its results under its batch id."""
    # Paths are read as patterns, so signs that have a meaning there are escaped.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", r["path"]) for r in files.select("path").collect()]
    parsed = stage_table(B.parse_lines(B.numbered_lines(files, paths)), "parsed-lines")
    B.accepted_bars(parsed).write.mode("overwrite").parquet(f"{accepted_root}/batch_id={batch_id}")
    B.rejected_lines(parsed).write.mode("overwrite").parquet(f"{rejected_root}/batch_id={batch_id}")


def start_file_ingest(
    files: DataFrame, accepted_root: str, rejected_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run the continuous ingest; with ``available_now`` it stops once the landed files are done."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, accepted_root, rejected_root)

    writer = files.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """All batches written under ``root``, without the batch id."""
    return spark.read.parquet(root).select(*columns)
