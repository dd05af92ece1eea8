"""Writing reports as sorted tab-separated text.

A report is one line per group: the key fields, then the value, joined by a
tab, with no header and no quoting, sorted ascending by the keys' UTF-8 bytes
(Spark's default binary string order). Each report goes to its own folder;
reading the part files in name order gives the sorted report. An existing
output folder is refused rather than overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradelens.operators.ordering import order_by_keys


def write_report(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``line`` sorted by ``keys`` as text; fails if ``path`` exists."""
    order_by_keys(lines, keys).select("line").write.mode("errorifexists").text(path)
