"""The functions that the README's tables name exist."""

from __future__ import annotations

import importlib.util
import pkgutil
import re
from pathlib import Path


def test_named_functions_exist():
    rows = re.findall(r"^\| [^|`]+ \| (`(?:functions|llm|operators|plans|sources)\..*) \|$", (Path(__file__).parents[1] / "README.md").read_text(), re.M)
    assert len(rows) > 20
    for row in rows:
        if "`llm." in row and importlib.util.find_spec("barsight.llm") is None:  # that package is optional
            continue
        for module, name in re.findall(r"`(?:([\w.]+)\.)?(\w+)(?:\([^`]*\))?`", row):
            within = module or within
            assert pkgutil.resolve_name(f"barsight.{within}.{name}")
