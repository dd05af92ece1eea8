"""Parsing of price and amount text into doubles.

A measure is valid when its trimmed text is a number in one of the spellings a
Java ``Double.parseDouble`` accepts:

* decimal: optional sign, digits with an optional point (at least one digit),
  optional exponent, optional ``d``/``f`` suffix -- ``12``, ``-1.5e3``, ``.5``,
  ``3d``;
* hexadecimal float: ``0x1p3``, ``-0X.8P1``;
* exactly ``NaN`` or ``Infinity`` with an optional sign.

Everything else is invalid: ``N/A``, ``-``, blanks, a decimal comma (``1,5``),
and ``inf``/``nan`` in other spellings even though Spark's cast would take
them. Validation is a JVM-side regular expression, and the conversion is
Spark's own string-to-double cast, which rounds to the nearest double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.text import trimmed

# Number spellings accepted as valid measures (decimal, hexadecimal float,
# NaN and Infinity), up to the true end of the trimmed text.
NUMBER_PATTERN = (
    r"^[+-]?("
    r"NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")\z"
)


def is_number(text: Column) -> Column:
    """True when the (already trimmed, non-null) text is a valid measure."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(c: Column | str, *, is_trimmed: bool = False) -> Column:
    """The measure as a double, or null when the text is not a valid number."""
    text = (F.col(c) if isinstance(c, str) else c) if is_trimmed else trimmed(c)
    return F.when(is_number(text), text.try_cast("double"))


def parse_positive(c: Column | str) -> Column:
    """The measure where it is a finite number above 0, else null."""
    number = parse_number(c)
    return F.when((number > 0) & (number < float("inf")), number)
