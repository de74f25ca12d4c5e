"""Date parsing and date-range validation.

Two audiences share these rules: the serving functions, which validate the
bounds a caller passes in Python before any data is read, and the request-log
jobs, which apply the same checks as Spark expressions to every logged request.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A served date bound: four digits, hyphen, two digits, hyphen, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

# Date styles found in delivered bar files, as (pattern that the text must
# match, Spark datetime pattern used to parse it).
BAR_DATE_STYLES = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)

# Reasons a date range is rejected, in the order the checks run.
RANGE_REASONS = ("missing_bound", "bad_pattern", "no_such_date", "reversed")


def validate_date_range(from_date: str, to_date: str) -> tuple[dt.date, dt.date]:
    """Check two ``YYYY-MM-DD`` bounds and return them as dates.

    Raises ``ValueError`` when a bound is missing, does not match the pattern,
    is not a real calendar date, or when the range is reversed.  Equal bounds
    are a valid one-day range.
    """
    if from_date is None or to_date is None:
        raise ValueError("missing_bound: both from_date and to_date are required")
    parsed = []
    for name, value in (("from_date", from_date), ("to_date", to_date)):
        if not isinstance(value, str) or not _ISO_RE.fullmatch(value):
            raise ValueError(f"bad_pattern: {name}={value!r} is not YYYY-MM-DD")
    for name, value in (("from_date", from_date), ("to_date", to_date)):
        try:
            parsed.append(dt.date.fromisoformat(value))
        except ValueError as exc:
            raise ValueError(f"no_such_date: {name}={value!r} ({exc})") from None
    if parsed[0] > parsed[1]:
        raise ValueError(f"reversed: from_date {from_date} is after to_date {to_date}")
    return parsed[0], parsed[1]


def _matches_iso(c: Column) -> Column:
    # rlike's "$" also matches before a final line break, so pin the length too.
    return (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN)


def iso_date_or_null(c: Column) -> Column:
    """The date written as ``YYYY-MM-DD`` text, or null if it is not a real date."""
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    ok = _matches_iso(c) & (F.date_format(parsed, "yyyy-MM-dd") == c)
    return F.when(ok, parsed)


def range_check_reason(from_col: Column, to_col: Column) -> Column:
    """First failed check of a logged date range, or null when it is valid.

    Checks, first failure wins: ``missing_bound``, ``bad_pattern``,
    ``no_such_date``, ``reversed``.
    """
    d_from = iso_date_or_null(from_col)
    d_to = iso_date_or_null(to_col)
    return (
        F.when(from_col.isNull() | to_col.isNull(), F.lit("missing_bound"))
        .when(~(_matches_iso(from_col) & _matches_iso(to_col)), F.lit("bad_pattern"))
        .when(d_from.isNull() | d_to.isNull(), F.lit("no_such_date"))
        .when(d_from > d_to, F.lit("reversed"))
    )


def parse_bar_date(c: Column) -> Column:
    """Parse a vendor date in any supported style; null unless a real date."""
    out = None
    for regex, pattern in BAR_DATE_STYLES:
        parsed = F.when(c.rlike(regex), F.try_to_date(c, pattern))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out
