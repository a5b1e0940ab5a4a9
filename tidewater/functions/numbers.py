"""Strict integer parsing: an optional sign followed only by ASCII digits.

Spark's cast trims white space and would accept ``"5\t"``; a pattern check first
makes any other character, including tabs and non-ASCII digits, invalid. Values
that overflow the target type are invalid too.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` (``bigint`` or ``int``), or null when invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


@cache
def _foreign_digits() -> tuple[str, str]:
    """All decimal digits that are not ASCII, and the ASCII digits they stand for."""
    digits = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def any_integer(text: Column, type_name: str) -> Column:
    """Like ``strict_integer``, with decimal digits of any script."""
    return strict_integer(F.translate(text, *_foreign_digits()), type_name)
