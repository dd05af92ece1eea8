"""Text forms of numbers in written reports.

Reports print means and ranges the way the original job output looks:

* a mean is the shortest decimal that reads back as the same double, plain
  with at least one fractional digit from 0.001 up to below 10^7 (``40.0``,
  ``133.25``) and as mantissa ``E`` exponent otherwise (``1.000003E7``,
  ``9.99E-4``); ``NaN``, ``Infinity`` and ``-Infinity`` as words;
* a range bound is that shortest decimal rounded half up to two places with a
  ``.`` point (``0.125`` gives ``0.13``).

Spark's own cast and ``format_string`` follow the JVM's digit generation,
which on Java 17 is not always the shortest (``2e23`` prints as
``1.9999999999999998E23``), so both forms are computed by Arrow-batched pandas
UDFs. They run only on aggregated report rows, never on the raw input.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tradelens.functions.shipping import ship_by_value

ship_by_value(__name__)

_CENT = Decimal("0.01")
# Wide enough for every double written out in full with two decimals.
_WIDE = Context(prec=400)


def _special(x: float) -> str | None:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return None


def shortest_double_text(x: float) -> str:
    """Shortest round-trip decimal of ``x`` in the layout of Java's Double.toString."""
    special = _special(x)
    if special is not None:
        return special
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digit_tuple, exponent = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digit_tuple))
    significant = digits.lstrip("0")
    # Position of the decimal point relative to the first significant digit.
    point = len(digits) + exponent - (len(digits) - len(significant))
    significant = significant.rstrip("0")
    minus = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{minus}0.{'0' * -point}{significant}"
        if point >= len(significant):
            return f"{minus}{significant}{'0' * (point - len(significant))}.0"
        return f"{minus}{significant[:point]}.{significant[point:]}"
    mantissa = significant[0] + "." + (significant[1:] or "0")
    return f"{minus}{mantissa}E{point - 1}"


def two_decimals_text(x: float) -> str:
    """The shortest decimal of ``x`` rounded half up to two places."""
    special = _special(x)
    if special is not None:
        return special
    value = Decimal(repr(x)).quantize(_CENT, rounding=ROUND_HALF_UP, context=_WIDE)
    return f"{value:f}"


def _format_series(values: pd.Series, fn) -> pd.Series:
    return pd.Series(
        [None if v is None else fn(float(v)) for v in values.astype(object)],
        dtype=object,
    )


@pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return _format_series(values, shortest_double_text)


@pandas_udf(StringType())
def _two_decimals_udf(values: pd.Series) -> pd.Series:
    return _format_series(values, two_decimals_text)


def _nullable(udf, c: Column | str) -> Column:
    # Arrow hands nulls of a double column to pandas as NaN, so nulls are
    # kept apart on the JVM side.
    value = F.col(c) if isinstance(c, str) else c
    return F.when(value.isNotNull(), udf(value))


def double_text(c: Column | str) -> Column:
    """Report text of a mean (see module docstring); null stays null."""
    return _nullable(_double_text_udf, c)


def cents_text(c: Column | str) -> Column:
    """Report text of a range bound: two decimals, rounded half up; null stays null."""
    return _nullable(_two_decimals_udf, c)
