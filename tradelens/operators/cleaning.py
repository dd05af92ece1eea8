"""Row filters and projections used by the analyses.

Each job decides for itself which rows are valid, so there is no single clean
table: a row may count in one report and be skipped by another. The
predicates below are the building blocks; all are JVM-side expressions that
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.functions.text import equals_ignore_case, trimmed


def project_trimmed(df: DataFrame, *cols: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``keep`` plus ``cols`` trimmed of U+0000..U+0020 (null as '')."""
    return df.select(*keep, *[trimmed(c).alias(c) for c in cols])


def non_blank(*cols: str) -> Column:
    """All the (already trimmed) fields are non-blank."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return cond


def filter_non_blank(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named trimmed field is non-blank."""
    return df.where(non_blank(*cols))


def matches_ignore_case(**values: str) -> Column:
    """Each named field equals its value ignoring case; fields are ANDed."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & equals_ignore_case(F.col(c), v)
    return cond


def filter_equals_ignore_case(df: DataFrame, **values: str) -> DataFrame:
    """Whole-field equality ignoring case (``Re-Export`` is not ``Export``)."""
    return df.where(matches_ignore_case(**values))


def filter_equals(df: DataFrame, **values: str) -> DataFrame:
    """Exact text equality on trimmed fields (``2016.0`` is not ``2016``)."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(str(v)))
    return df.where(cond)


def parse_measure(df: DataFrame, col: str, *, alias: str | None = None) -> DataFrame:
    """Replace the trimmed text ``col`` by its double and drop rows that do not parse."""
    name = alias or col
    parsed = parse_number(F.col(col), is_trimmed=True)
    others = [c for c in df.columns if c not in (col, name)]
    return df.select(*others, parsed.alias(name)).where(F.col(name).isNotNull())
