"""Delivered vendor CSV bar files: parsing, validation and audits.

Input is one row per physical line: ``file_path``, ``line_no`` (1-based, line 1
is the header) and ``line``.  :func:`lines_from_files` builds that shape from
files on disk; the bar_lines table already has it.

Parsing rules
-------------
* Line 1 is the header; a leading byte-order mark is ignored.  Columns bind by
  header name, so files with extra or reordered columns read correctly.
* Fields are split on commas.  A field loses its surrounding spaces, a trailing
  carriage return and enclosing double quotes.
* Blank lines (empty once spaces and carriage returns are removed) are skipped.
* A data line is accepted when its field count equals the header's, ``Date``
  parses as ``yyyy-MM-dd``, ``M/d/yyyy`` or ``yyyyMMdd`` (a real date),
  ``ticker`` is non-empty, ``close`` is a number or one of the null markers
  (empty, ``N/A``, ``NaN``, ``-``, ``null``), and ``volume`` is empty (null) or
  a number with zero fraction.  Otherwise the first broken rule is its reason:
  ``field_count``, ``bad_date``, ``empty_ticker``, ``bad_close``,
  ``bad_volume``.  Every data line of a file whose header lacks Date, ticker,
  close or volume is rejected as ``bad_header``.

Everything is a Spark expression (``split``, ``transform``, regular
expressions); each line meets its file's header through a join on the file
path, broadcast when the number of files is small and otherwise shuffled with
adaptive skew handling, so one very large file is still read by many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsight.functions.dates import parse_bar_date
from barsight.operators.joins import join_small
from barsight.sources.catalog import stage_table

REQUIRED_COLUMNS = ("Date", "ticker", "close", "volume")
STANDARD_HEADER = "Date,ticker,close,volume"
# Text that stands for a missing close price.
NULL_PRICE_MARKERS = ("", "N/A", "NaN", "-", "null")
REJECT_REASONS = ("bad_header", "field_count", "bad_date", "empty_ticker", "bad_close", "bad_volume")

BOM = "\ufeff"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_field(c: Column) -> Column:
    """Strip surrounding spaces and carriage returns, then enclosing double quotes."""
    trimmed = F.btrim(c, F.lit(" \r"))
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    inner = trimmed.substr(F.lit(2), F.length(trimmed) - 2)
    return F.btrim(F.when(quoted, inner).otherwise(trimmed), F.lit(" "))


def split_fields(line: Column) -> Column:
    """The cleaned comma-separated fields of a line (trailing empty fields kept)."""
    return F.transform(F.split(line, ",", -1), clean_field)


def header_text(line: Column) -> Column:
    """Header line without a byte-order mark, trailing carriage return or surrounding spaces."""
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    return F.regexp_replace(no_bom, r"^[ \r]+|[ \r]+$", "")


def is_blank(line: Column) -> Column:
    """True for a line that is empty once spaces and carriage returns are removed."""
    return F.regexp_replace(line, r"[ \r]", "") == ""


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, cleaned fields and column positions."""
    head = lines.where(F.col("line_no") == 1).select("file_path", header_text(F.col("line")).alias("header"))
    head = head.withColumn("_hfields", split_fields(F.col("header")))
    for name in REQUIRED_COLUMNS:
        head = head.withColumn(f"_i_{name}", F.array_position(F.col("_hfields"), name).cast("int"))
    return head


def _field(name: str) -> Column:
    pos = F.col(f"_i_{name}")
    return F.when(pos > 0, clean_field(F.try_element_at(F.col("_fields"), pos)))


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def whole_number(c: Column) -> Column:
    """A count written as a number with zero fraction, as a long; otherwise null.

    Plain notation is judged by its digits (``100``, ``100.0``, ``100.``), so
    no fraction is lost to rounding; exponent notation (``1.5e3``) by its
    decimal value.
    """
    plain = c.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    exponent = c.rlike(NUMBER) & c.rlike("[eE]")
    value = c.try_cast("decimal(38,18)")
    whole = plain | (exponent & (value == F.floor(value)))
    return F.when(whole, value.try_cast("bigint"))


def parse_lines(lines: DataFrame, max_broadcast_files: int = 200_000) -> DataFrame:
    """Classify every line after the header.

    Output: file_path, line_no, line, blank (bool), reason (null when the line
    is accepted or blank) and the typed values ticker, Date, close, volume
    (null unless accepted).  The work runs as successive projections, so each
    line is split once and only the four bound fields are cleaned and parsed.
    """
    spark = lines.sparkSession
    heads = file_headers(lines)
    body = lines.where(F.col("line_no") > 1)
    cores = spark.sparkContext.defaultParallelism
    if body.rdd.getNumPartitions() < cores:
        # Parsing costs far more CPU than reading; a scan of a few large files
        # yields few partitions, so spread the lines (of one file too) over the cores.
        body = body.repartition(cores, "file_path", "line_no")
    body = join_small(body, heads, "file_path", "left", max_rows=max_broadcast_files)
    has_header = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_header = has_header & F.coalesce(F.col(f"_i_{name}") > 0, F.lit(False))
    body = body.select(
        "file_path",
        "line_no",
        "line",
        is_blank(F.col("line")).alias("blank"),
        has_header.alias("_has_header"),
        F.size("_hfields").alias("_n_header"),
        *[F.col(f"_i_{n}") for n in REQUIRED_COLUMNS],
        F.split(F.col("line"), ",", -1).alias("_fields"),
    )
    body = body.select(
        "file_path", "line_no", "line", "blank", "_has_header",
        (F.size("_fields") == F.col("_n_header")).alias("_count_ok"),
        *[_field(n).alias(f"_t_{n}") for n in REQUIRED_COLUMNS],
    )
    volume_text = F.col("_t_volume")
    body = body.select(
        "file_path", "line_no", "line", "blank", "_has_header", "_count_ok",
        F.col("_t_ticker").alias("_ticker"),
        parse_bar_date(F.col("_t_Date")).alias("_date"),
        F.col("_t_close").isin(*NULL_PRICE_MARKERS).alias("_close_null"),
        _number(F.col("_t_close")).alias("_close"),
        (volume_text == "").alias("_volume_empty"),
        whole_number(volume_text).alias("_volume"),
    )
    reason = (
        F.when(F.col("blank"), F.lit(None).cast("string"))
        .when(~F.col("_has_header"), F.lit("bad_header"))
        .when(~F.col("_count_ok"), F.lit("field_count"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_ticker") == "", F.lit("empty_ticker"))
        .when(~F.col("_close_null") & F.col("_close").isNull(), F.lit("bad_close"))
        .when(~F.col("_volume_empty") & F.col("_volume").isNull(), F.lit("bad_volume"))
    )
    body = body.withColumn("reason", reason)
    accepted = ~F.col("blank") & F.col("reason").isNull()
    return body.select(
        "file_path",
        "line_no",
        "line",
        "blank",
        "reason",
        F.when(accepted, F.col("_ticker")).alias("ticker"),
        F.when(accepted, F.col("_date")).alias("Date"),
        F.when(accepted & ~F.col("_close_null"), F.col("_close")).alias("close"),
        F.when(accepted, F.col("_volume")).alias("volume"),
    )


def accepted_bars(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed bars: file_path, line_no, ticker, Date, close, volume."""
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select(
        "file_path", "line_no", "ticker", "Date", "close", "volume"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with their reason: file_path, line_no, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def load_summary(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: n_lines (header included), n_blank, n_accepted, n_rejected."""
    per_file = parsed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_body"),
        F.sum(F.col("blank").cast("long")).alias("n_blank"),
        F.sum((~F.col("blank") & F.col("reason").isNull()).cast("long")).alias("n_accepted"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("n_rejected"),
    )
    files = lines.where(F.col("line_no") == 1).select("file_path")
    out = files.join(per_file, "file_path", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_path",
        (F.coalesce(F.col("_body"), zero) + 1).alias("n_lines"),
        F.coalesce(F.col("n_blank"), zero).alias("n_blank"),
        F.coalesce(F.col("n_accepted"), zero).alias("n_accepted"),
        F.coalesce(F.col("n_rejected"), zero).alias("n_rejected"),
    )


def header_audit(lines: DataFrame) -> DataFrame:
    """Per file: header, n_fields, has_required (Date, ticker, close, volume present), standard."""
    heads = file_headers(lines)
    has_required = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_required = has_required & (F.col(f"_i_{name}") > 0)
    return heads.select(
        "file_path",
        "header",
        F.size(F.split(F.col("header"), ",", -1)).cast("int").alias("n_fields"),
        has_required.alias("has_required"),
        (F.col("header") == STANDARD_HEADER).alias("standard"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Ordered pairs of different files with identical content.

    Files are identical when they have the same number of lines and the same
    text at every line number.  Each file is reduced to a fingerprint by a
    partial aggregate: its line count and two independent 64-bit hashes of
    (line number, text), summed exactly as decimals (128 bits in all).  Files
    sharing a fingerprint are paired by an equi-join; the output is those pairs.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    prints = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    a = prints.select("file_path", "_n", "_h1", "_h2")
    b = prints.select(F.col("file_path").alias("same_as"), "_n", "_h1", "_h2")
    return a.join(b, ["_n", "_h1", "_h2"]).where(F.col("file_path") != F.col("same_as")).select(
        "file_path", "same_as"
    )


def listed_files(files: DataFrame, base: str | None = None, named_by: str | None = None) -> DataFrame:
    """Of a ``binaryFile`` source, each file's path and name; contents stay unread.

    The name is the column ``named_by`` where that is filled, otherwise the path (below ``base`` when given).
    """
    name = F.col("path")
    if base is not None:
        name = F.regexp_replace(name, "^.*?" + re.escape(base.rstrip("/").split(":", 1)[-1]) + "/", "")
    if named_by is not None:
        name = F.coalesce(named_by, name)
    return files.select("path", name.alias("file_path"))


def lines_from_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read text files as (file_path, line_no, line) rows; names are relative to ``base`` when given."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return numbered_lines(listed_files(files, base), [path])


def numbered_lines(files: DataFrame, paths: list[str]) -> DataFrame:
    """The lines of the files found at ``paths``, numbered from 1; ``files`` gives their names (see :func:`listed_files`).

    Lines end at line feeds only, and a final one does not start another line; an
    empty file has none.  Spark reads a large file in several parts.  Lines are
    counted within each part, and the parts before it are added from
    one small row for each.  They are staged first, as a second read might be cut
    into other parts.
    """
    spark = files.sparkSession
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    part = [F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_block_start").alias("start")]
    read = stage_table(text.select(*part, F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "file-lines")
    parts = read.groupBy("uri", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("uri").orderBy("start")) - F.col("n")
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    parts = parts.select("uri", "start", (before - F.col("first") + 1).alias("shift"), F.regexp_replace(path, "^file:/+", "file:/").alias("path"))
    named = parts.join(files.select("path", "file_path"), "path")
    lines = join_small(read, named.select("uri", "start", "file_path", "shift"), ["uri", "start"])
    return lines.select("file_path", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_bars_csv(spark: SparkSession, path: str, infer: bool = False, date_format: str | None = None) -> DataFrame:
    """Read a file or folder of bar CSVs that have a header row.

    With ``infer=True`` Spark guesses column types from the data, exactly as the
    original batch jobs read their input: columns bind by position, an all-digit
    ticker may become a number and dates in a non-ISO style stay text.  By
    default every column is read as text and the known columns are converted:
    ``Date`` with ``date_format`` (or the supported vendor styles), ``close``
    to double and ``volume`` to a whole number; unparseable values become null
    and other columns stay text.  The header of the first file fixes the
    columns, and every other file's header is checked against it: a file whose
    header differs fails the read instead of having its columns bound by
    position.
    """
    reader = spark.read.option("header", True)
    if infer:
        return reader.option("inferSchema", True).csv(path)
    names = reader.option("inferSchema", False).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = reader.schema(schema).option("enforceSchema", False).csv(path)
    out = raw
    if "Date" in raw.columns:
        text = F.trim(F.col("Date"))
        date = F.try_to_date(text, date_format) if date_format else parse_bar_date(text)
        out = out.withColumn("Date", date)
    if "close" in raw.columns:
        out = out.withColumn("close", _number(F.trim(F.col("close"))))
    if "volume" in raw.columns:
        out = out.withColumn("volume", whole_number(F.trim(F.col("volume"))))
    return out
