"""Add columns to Arrow batches and to the schema that Spark is told."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import StructField, StructType


def extended(schema: StructType, new: str) -> StructType:
    """The schema with new columns at its end; a column that has a new one's name gives way."""
    added = StructType.fromDDL(new)
    taken = {name.lower() for name in added.names}
    return StructType([StructField(f.name, f.dataType) for f in schema if f.name.lower() not in taken] + list(added))


def extend(rows: pa.Table | pa.RecordBatch, schema: StructType, new: dict[str, pa.Array]) -> pa.Table:
    """The rows' columns and the new ones, in the schema's order."""
    return pa.table([new[name] if name in new else rows.column(name) for name in schema.names], names=schema.names)
