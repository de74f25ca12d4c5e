"""Column expressions shared by the bar operators.

All helpers build Spark ``Column`` expressions from built-in functions so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Smallest 32-bit integer.  Spark dates span years 1 to 9999, i.e. about
# -719,000 to 2,933,000 days from 1970-01-01, so this key can never collide
# with a real date and sorts before all of them.
NULL_DAY_KEY = -(2**31)

FLOATING_TYPES = (T.DoubleType, T.FloatType)
ORDERABLE_TYPES = (
    T.NumericType,
    T.StringType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.BooleanType,
    T.BinaryType,
)


def as_percent(column: Column | str, scale: int = 4) -> Column:
    """A fraction times 100, rounded half-up to ``scale`` decimals."""
    c = F.col(column) if isinstance(column, str) else column
    return F.round(c * F.lit(100.0), scale)


def is_present(df: DataFrame, name: str) -> Column:
    """True when the column holds a value: not null, and not NaN if floating."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, FLOATING_TYPES):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, names: Iterable[str] | None = None) -> Column:
    """True when every listed column (default: all) holds a value."""
    names = list(df.columns if names is None else names)
    cond = F.lit(True)
    for name in names:
        cond = cond & is_present(df, name)
    return cond


def value_present(c: Column) -> Column:
    """Not null and not NaN, for a floating expression."""
    return c.isNotNull() & ~F.isnan(c)


def orderable_columns(df: DataFrame, skip: Iterable[str] = ()) -> list[str]:
    """Columns whose type has a total order, in frame order, minus ``skip``."""
    skip = set(skip)
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, ORDERABLE_TYPES)
    ]
