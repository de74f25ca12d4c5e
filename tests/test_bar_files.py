"""Vendor CSV parsing checked against a plain-Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

import pandas as pd
import pytest

from barsight.plans.ingest import ACCEPTED_TABLE, QUARANTINE_TABLE, ingest_bar_files
from barsight.sources import bar_files as B
from barsight.sources.catalog import Workspace
from barsight.sources.tables import read_bar_lines

from helpers import tables_root

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
REQUIRED = ("Date", "ticker", "close", "volume")


def clean(field: str) -> str:
    f = field.strip(" \r")
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        f = f[1:-1]
    return f.strip(" ")


def parse_date(text: str):
    styles = ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"), (r"[0-9]{8}", "%Y%m%d"))
    for regex, fmt in styles:
        if re.fullmatch(regex, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def brute_force(lines: pd.DataFrame):
    """Accepted rows, rejected rows and per-file counts, computed line by line."""
    accepted, rejected, summary = [], [], {}
    for path, group in lines.groupby("file_path"):
        group = group.sort_values("line_no")
        rows = list(zip(group.line_no, group.line))
        header = rows[0][1].lstrip("\ufeff").strip(" \r")
        hfields = [clean(f) for f in header.split(",")]
        pos = {name: (hfields.index(name) if name in hfields else None) for name in REQUIRED}
        counts = {"n_lines": len(rows), "n_blank": 0, "n_accepted": 0, "n_rejected": 0}
        for line_no, line in rows[1:]:
            if line.replace(" ", "").replace("\r", "") == "":
                counts["n_blank"] += 1
                continue
            fields = [clean(f) for f in line.split(",")]
            reason = None
            if any(p is None for p in pos.values()):
                reason = "bad_header"
            elif len(fields) != len(hfields):
                reason = "field_count"
            else:
                date = parse_date(fields[pos["Date"]])
                ticker = fields[pos["ticker"]]
                close_t = fields[pos["close"]]
                vol_t = fields[pos["volume"]]
                close = None
                volume = None
                if date is None:
                    reason = "bad_date"
                elif ticker == "":
                    reason = "empty_ticker"
                elif close_t not in ("", "N/A", "NaN", "-", "null") and not NUMBER.fullmatch(close_t):
                    reason = "bad_close"
                else:
                    if close_t not in ("", "N/A", "NaN", "-", "null"):
                        close = float(close_t)
                    if vol_t != "":
                        ok = NUMBER.fullmatch(vol_t) is not None
                        if ok:
                            from decimal import Decimal

                            d = Decimal(vol_t)
                            ok = d == d.to_integral_value()
                            volume = int(d) if ok else None
                        if not ok:
                            reason = "bad_volume"
            if reason is None:
                counts["n_accepted"] += 1
                accepted.append((path, line_no, ticker, date, close, volume))
            else:
                counts["n_rejected"] += 1
                rejected.append((path, line_no, line, reason))
        summary[path] = counts
    return accepted, rejected, summary


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def parsed_pair(request, spark):
    folder = os.path.join(tables_root(), request.param)
    lines = read_bar_lines(spark, folder)
    return lines, B.parse_lines(lines), brute_force(lines.toPandas())


def test_accepted_lines(parsed_pair):
    _, parsed, (accepted, _, _) = parsed_pair
    got = {(r.file_path, r.line_no): (r.ticker, r.Date, r.close, r.volume) for r in B.accepted_bars(parsed).collect()}
    want = {(a[0], a[1]): a[2:] for a in accepted}
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        assert g[0] == v[0] and g[1] == v[1] and g[3] == v[3], (k, g, v)
        assert (g[2] is None and v[2] is None) or abs(g[2] - v[2]) <= 1e-12 * max(1.0, abs(v[2])), (k, g, v)


def test_rejected_lines(parsed_pair):
    _, parsed, (_, rejected, _) = parsed_pair
    got = {(r.file_path, r.line_no): (r.line, r.reason) for r in B.rejected_lines(parsed).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in rejected}
    assert got == want


def test_load_summary(parsed_pair):
    lines, parsed, (_, _, summary) = parsed_pair
    got = {r.file_path: r.asDict() for r in B.load_summary(lines, parsed).collect()}
    assert got.keys() == summary.keys()
    for path, counts in summary.items():
        row = got[path]
        assert {k: row[k] for k in counts} == counts
        assert row["n_lines"] == 1 + row["n_blank"] + row["n_accepted"] + row["n_rejected"]


def test_header_audit(parsed_pair):
    lines, _, _ = parsed_pair
    pdf = lines.toPandas()
    got = {r.file_path: r for r in B.header_audit(lines).collect()}
    for path, group in pdf.groupby("file_path"):
        header = group[group.line_no == 1].line.iloc[0].lstrip("\ufeff").strip(" \r")
        row = got[path]
        assert row.header == header
        assert row.n_fields == len(header.split(","))
        fields = [clean(f) for f in header.split(",")]
        assert row.has_required == all(n in fields for n in REQUIRED)
        assert row.standard == (header == "Date,ticker,close,volume")


def test_resent_files(parsed_pair):
    lines, _, _ = parsed_pair
    pdf = lines.toPandas()
    content = {p: tuple(g.sort_values("line_no").line) for p, g in pdf.groupby("file_path")}
    want = {(a, b) for a in content for b in content if a != b and content[a] == content[b]}
    got = {(r.file_path, r.same_as) for r in B.resent_files(lines).collect()}
    assert got == want


def test_made_up_edge_lines(spark):
    # Made-up file for the test: quoted, padded and malformed fields.
    rows = [
        ("f.csv", 1, "\ufeffticker,Date,close,volume,currency\r"),
        ("f.csv", 2, ' "abc" ,2024-01-05,1.5,100.0,USD'),
        ("f.csv", 3, "abc,1/5/2024,N/A,,USD"),
        ("f.csv", 4, "abc,2024-02-30,1.5,100,USD"),
        ("f.csv", 5, "   \r"),
        ("f.csv", 6, ",20240105,1.5,100,USD"),
        ("f.csv", 7, "abc,20240105,x,100,USD"),
        ("f.csv", 8, "abc,20240105,1.5,100.5,USD"),
        ("f.csv", 9, "abc,20240105,1.5"),
        ("f.csv", 10, "abc,20240105,1.5,100.00000000001,USD"),
        ("f.csv", 11, "abc,20240105,1.5,1.5e3,USD"),
        ("f.csv", 12, "abc,20240105,1.5,100.,USD"),
        ("g.csv", 1, "Date,ticker,close"),
        ("g.csv", 2, "2024-01-05,abc,1.0"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    parsed = B.parse_lines(lines)
    reasons = {(r.file_path, r.line_no): r.reason for r in B.rejected_lines(parsed).collect()}
    assert reasons == {
        ("f.csv", 4): "bad_date",
        ("f.csv", 6): "empty_ticker",
        ("f.csv", 7): "bad_close",
        ("f.csv", 8): "bad_volume",
        ("f.csv", 9): "field_count",
        ("f.csv", 10): "bad_volume",
        ("g.csv", 2): "bad_header",
    }
    ok = {r.line_no: (r.ticker, str(r.Date), r.close, r.volume) for r in B.accepted_bars(parsed).collect()}
    assert ok == {
        2: ("abc", "2024-01-05", 1.5, 100),
        3: ("abc", "2024-01-05", None, None),
        11: ("abc", "2024-01-05", 1.5, 1500),
        12: ("abc", "2024-01-05", 1.5, 100),
    }


def test_a_delivery_that_runs_again_adds_nothing(spark, scratch):
    # Made-up lines of two files.
    lines = [("a.csv", 1, "Date,ticker,close,volume"), ("a.csv", 2, "2024-01-02,A,1.5,10"), ("a.csv", 3, "never,A,1.5,10"), ("b.csv", 1, "Date,ticker,close,volume"), ("b.csv", 2, "2024-01-03,A,2.5,10")]
    lines = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    ws = Workspace(f"ingest_{uuid.uuid4().hex[:8]}", os.path.join(scratch, "ingest", uuid.uuid4().hex[:8]))
    assert [r.close for r in ingest_bar_files(lines.where("file_path = 'a.csv'"), ws).collect()] == [1.5]
    assert sorted(r.close for r in ingest_bar_files(lines, ws).collect()) == [1.5, 2.5]
    assert [r.close for r in ingest_bar_files(lines.where("file_path = 'b.csv'"), ws).collect()] == [2.5]
    assert sorted(r.close for r in spark.table(ws.name(ACCEPTED_TABLE)).collect()) == [1.5, 2.5]
    assert spark.table(ws.name(QUARANTINE_TABLE)).count() == 1
