"""Text cleaning expressions: trimming and case-insensitive comparison.

Every field of a trade record is text. Before a field is grouped, compared or
parsed it is trimmed of the characters U+0000 to U+0020 at both ends (spaces,
tabs and other control characters), and a missing field counts as blank.
No-break spaces and other Unicode spaces are ordinary characters and stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 characters removed from both ends of a field: U+0000 through U+0020.
WHITESPACE = "".join(chr(code) for code in range(0x21))

NO_BREAK_SPACE = "\u00a0"

# A year that counts as a number: four ASCII digits and nothing else.
FOUR_DIGITS = r"^[0-9]{4}\z"

# Characters whose lower case in Spark's full string mapping differs from the
# lower case of the single character: capital dotted I becomes "i" plus a
# combining dot, and capital sigma becomes a final sigma at the end of a word.
# Mapping them first makes lower() fold each character on its own.
_UPPER_SPECIAL = "İΣ"
_LOWER_SPECIAL = "iσ"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The field trimmed of U+0000..U+0020 at both ends; null becomes ''."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE))


def fully_trimmed(c: Column | str) -> Column:
    """The field trimmed of no-break spaces too; null becomes ''."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE + NO_BREAK_SPACE))


def folded(c: Column | str) -> Column:
    """Lower case, folding each character on its own (no context rules)."""
    return F.lower(F.translate(_col(c), _UPPER_SPECIAL, _LOWER_SPECIAL))


def text_key(c: Column | str) -> Column:
    """What spellings of one name have in common: fully trimmed, in lower case."""
    return folded(fully_trimmed(c))


def equals_ignore_case(c: Column | str, value: Column | str) -> Column:
    """Whole-field equality ignoring case; ``value`` is a literal or a column."""
    other = value if isinstance(value, Column) else F.lit(value)
    return folded(c) == folded(other)
