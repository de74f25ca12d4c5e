"""Streaming jobs stopped and restarted from their checkpoints: nothing lost, nothing repeated."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from barsight.sources import bar_files as B
from barsight.sources.tables import read_bar_lines, read_bar_updates
from barsight.streaming import files as SF

from helpers import tables_root


@pytest.fixture(scope="module")
def feed(spark):
    return read_bar_updates(spark, os.path.join(tables_root(), "odd"))


def _split(df, column):
    cut = df.approxQuantile(column, [0.5], 0.0)[0] if column != "received_at" else None
    if cut is None:
        cut = df.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
        first = df.where(F.unix_micros("received_at") <= cut)
        second = df.where(F.unix_micros("received_at") > cut)
    else:
        first, second = df.where(F.col(column) <= cut), df.where(F.col(column) > cut)
    return first, second


def test_file_ingest_restart(spark):
    folder = os.path.join(tables_root(), "odd")
    lines = read_bar_lines(spark, folder)
    names = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    root = tempfile.mkdtemp(prefix="landing-")
    landing, good, bad, checkpoint = (os.path.join(root, n) for n in ("landing", "good", "bad", "checkpoint"))

    def land(subset):
        part = lines.where(F.col("file_path").isin(subset))
        (part.repartition("file_path").sortWithinPartitions("file_path", "line_no")
         .select("file_path", "line").write.mode("append").partitionBy("file_path").text(landing))

    half = len(names) // 2
    land(names[:half])
    SF.start_file_ingest(SF.read_landed_files(spark, landing, 1), good, bad, checkpoint).awaitTermination()
    land(names[half:])
    SF.start_file_ingest(SF.read_landed_files(spark, landing, 1), good, bad, checkpoint).awaitTermination()
    cols = ["file_path", "line_no", "ticker", "Date", "close", "volume"]
    got = SF.read_ingested(spark, good, cols)
    want = B.accepted_bars(B.parse_lines(lines))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    rejected = SF.read_ingested(spark, bad, ["file_path", "line_no", "line", "reason"])
    assert rejected.exceptAll(B.rejected_lines(B.parse_lines(lines))).count() == 0


def test_many_small_files_are_taken_in_few_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    for i in range(10):
        folder = landing / f"file_path={i}.csv"
        folder.mkdir(parents=True)
        (folder / "part").write_text(f"Date,ticker,close,volume\n2024-01-02,T{i},1.5,10\n2024-01-03,,1.5,10\n")
    size = (folder / "part").stat().st_size
    for bound, batches in ((100 * size, 1), (7 * size, 2)):
        good, bad, checkpoint = (str(tmp_path / f"{n}-{batches}") for n in ("good", "bad", "checkpoint"))
        SF.start_file_ingest(SF.read_landed_files(spark, str(landing), max_bytes_per_trigger=bound), good, bad, checkpoint).awaitTermination()
        assert len([d for d in os.listdir(good) if d.startswith("batch_id=")]) == batches
        assert sorted(r.ticker for r in SF.read_ingested(spark, good, ["ticker"]).collect()) == [f"T{i}" for i in range(10)]
        assert SF.read_ingested(spark, bad, ["reason"]).where("reason = 'empty_ticker'").count() == 10
