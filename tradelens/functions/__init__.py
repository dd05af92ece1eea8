"""Column expressions shared by every job."""

from tradelens.functions.text import WHITESPACE, folded, equals_ignore_case, trimmed
from tradelens.functions.numbers import NUMBER_PATTERN, is_number, parse_number

__all__ = [
    "WHITESPACE",
    "folded",
    "equals_ignore_case",
    "trimmed",
    "NUMBER_PATTERN",
    "is_number",
    "parse_number",
]
