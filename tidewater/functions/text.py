"""Tokenizing on single spaces with the classic ``String.split(" ")`` rules.

Leading and inner empty tokens are kept, trailing empty tokens are dropped, an
empty line yields one empty token and a line of only spaces yields none. Only the
space character separates; tabs, carriage returns and punctuation stay in tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_split(line: Column | str) -> Column:
    """Array of tokens of ``line``; null for a null line."""
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def split_text_lines(text: Column | str) -> Column:
    """Lines of a text at newline characters; a carriage return before a newline
    belongs to the line break. A final newline ends the last line."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(F.regexp_replace(c, r"\r?\n\z", ""), r"\r?\n", -1)
