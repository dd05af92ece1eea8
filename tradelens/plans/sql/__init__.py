"""Reference SQL for the jobs, one ``<job name>.sql`` file per job.

Each file is a standalone query over the tables registered as views under
their own names (``trade_lines``, ``trade_records``, ``trade_files``,
``report_targets``). The tests run them on DuckDB and compare the results
with the Spark jobs. They restate what a job returns in plain SQL; the Spark
jobs do not use them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
