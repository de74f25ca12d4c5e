"""Answer SQL kept beside the plans that it checks.

Each ``<name>.sql`` file in this package states, in DuckDB SQL over the bar
tables, what the query of the same name returns.  The test suite runs the SQL
and the Spark query on the same tables and compares the results.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``barsight/plans/<name>.sql``."""
    return resources.files("barsight.plans").joinpath(f"{name}.sql").read_text()
