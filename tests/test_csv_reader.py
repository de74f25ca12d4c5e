"""Reading bar CSV files: typed reading with a date format, and the inferring reader."""

from __future__ import annotations

import os
import tempfile

from barsight.plans import metrics as M
from barsight.sources.bar_files import lines_from_files, read_bars_csv

TEXT_FORMATS = "Date,ticker,close,volume\n1/2/2024,0700,10.0,100\n1/10/2024,0700,11.0,100.0\n1/11/2024,0700,N/A,100\n"
TIE_OVERFLOW = "Date,ticker,close,volume\n2024-01-03,BIG,100000,100000\n2024-01-02,BIG,100000,100000\n"


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "bars.csv"), "w") as f:
        f.write(text)
    return folder


def test_typed_read_keeps_ticker_text_and_whole_volumes(spark):
    bars = read_bars_csv(spark, write_csv(TEXT_FORMATS), date_format="M/d/yyyy")
    rows = sorted(bars.collect(), key=lambda r: r.Date)
    assert [r.ticker for r in rows] == ["0700"] * 3
    assert [r.volume for r in rows] == [100, 100, 100]
    assert rows[2].close is None
    q1 = {str(r.date): r.average_return for r in M.average_daily_return(bars).collect()}
    assert q1 == {"2024-01-10": 10.0}
    q2 = M.highest_average_traded_value(bars).collect()
    assert [(str(r.date), r.average_traded_value) for r in q2] == [("2024-01-10", 1100.0)]
    q3 = {r.ticker: r.annualized_volatility for r in M.most_volatile_stock(bars).collect()}
    assert q3 == {"0700": None}


def test_vendor_date_styles_without_a_format(spark):
    bars = read_bars_csv(spark, write_csv(TEXT_FORMATS))
    assert sorted(str(r.Date) for r in bars.collect()) == ["2024-01-02", "2024-01-10", "2024-01-11"]


def test_inferring_reader_matches_original_jobs(spark):
    bars = read_bars_csv(spark, write_csv(TIE_OVERFLOW), infer=True)
    types = dict(bars.dtypes)
    assert types["close"] == "int" and types["volume"] == "int"
    q2 = M.highest_average_traded_value(bars).collect()
    assert [(str(r.date), r.average_traded_value) for r in q2] == [("2024-01-02", 10000000000.0)]


def test_lines_from_files_numbers_lines(spark):
    folder = write_csv(TEXT_FORMATS)
    lines = sorted(lines_from_files(spark, folder, base=folder).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert lines[0].line == "Date,ticker,close,volume"
    assert {r.file_path for r in lines} == {"bars.csv"}


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark, tmp_path):
    want = {"long [1].csv": [f"line {i}" + "x" * (i % 40) for i in range(3000)], "carriage+returns.csv": ["a\r", "", "b\rc", ""], "empty.csv": []}
    for name, lines in want.items():
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = lines_from_files(spark, str(tmp_path), base=str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r) for r in got) == sorted((name, i + 1, line) for name, lines in want.items() for i, line in enumerate(lines))


def test_typed_read_rejects_files_with_other_headers(spark):
    import pytest

    folder = write_csv(TIE_OVERFLOW)
    with open(os.path.join(folder, "swapped.csv"), "w") as f:
        f.write("ticker,Date,close,volume\nBIG,2024-01-04,1.0,1\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_bars_csv(spark, folder).collect()
