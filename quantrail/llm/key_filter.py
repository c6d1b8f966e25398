"""Rule out rows by their key before a join has to shuffle them.

A join of long texts with a list of keys moves every text, even if the list names few
of them.  A table of bits, one for each hash of a key, is small enough to go to all
texts instead.  It has a fixed size, whatever the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantrail.llm.columns import free_name

#: Bits in the table, 64 in a row.  With a tenth as many keys, a tenth of the other rows pass.
BITS = 1 << 26


def mark_possible(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``, false only where ``key`` is not in the column ``key`` of ``keys``.

    A few other rows are marked as well, so an exact join has to follow where that matters.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    at, bits = free_name(rows, "word"), free_name(rows, "bits")
    table = keys.groupBy(word.alias(at)).agg(F.bit_or(bit).alias(bits))
    marked = rows.withColumn(at, word).join(F.broadcast(table), at, "left")
    return marked.select(*rows.columns, (F.coalesce(F.col(bits), F.lit(0)).bitwiseAND(bit) != 0).alias(name))


def possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` is in ``keys``, and a few others."""
    name = free_name(rows, "possible")
    return mark_possible(rows, key, keys, name).where(name).select(rows.columns)


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``keys``; those with a null key stay."""
    name = free_name(rows, "possible")
    marked = mark_possible(rows, key, keys, name)
    doubtful = marked.where(name).join(keys.select(key), key, "left_anti")
    return marked.where(~F.col(name)).unionByName(doubtful).select(rows.columns)
