"""Column expressions shared across the library."""

from barsight.functions.columns import (
    NULL_DAY_KEY,
    all_present,
    as_percent,
    is_present,
    orderable_columns,
    value_present,
)
from barsight.functions.dates import (
    ISO_DATE_PATTERN,
    iso_date_or_null,
    parse_bar_date,
    range_check_reason,
    validate_date_range,
)

__all__ = [
    "NULL_DAY_KEY",
    "ISO_DATE_PATTERN",
    "all_present",
    "as_percent",
    "is_present",
    "iso_date_or_null",
    "orderable_columns",
    "parse_bar_date",
    "range_check_reason",
    "validate_date_range",
    "value_present",
]
