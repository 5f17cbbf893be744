"""Column expressions for the words and characters of whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_list(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; none for an empty text."""
    return F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda word: word != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of the text are in the given ranges, written as in a regular expression's brackets."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))
