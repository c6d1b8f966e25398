"""Small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a maximal run of characters other than ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_or_empty(col: str | Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array, in order."""
    return F.array_remove(F.split(text, WORD_GAP, -1), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark inlines column expressions into lambdas, where they would run again
    for every element; a lambda variable holds a finished value.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
