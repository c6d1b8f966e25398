"""Removal of long word spans that occur in an earlier document.

The corpus is seen as a De Bruijn graph whose edges are runs of words.  Storing
all runs would take many times the room of the texts, so each window of 50 words
stands on its anchor: the shorter run in it with the lowest hash.  Equal windows
have equal anchors, and neighbouring windows mostly share one.

1. Neighbouring windows with one anchor are compacted into a path, which keeps its
   anchor, a 96-bit hash of all its words and its place in the text.
2. A join leaves the paths whose anchor occurs in several documents; no other
   window can repeat.
3. Equal paths hold equal windows, so in all documents but the first of a path
   every window of it repeats.
4. An anchor with different paths is a branch.  There the first document of each
   path has its single windows hashed, to find those that another path had earlier.
5. Words covered by a window that also starts in an earlier document go.

Nothing is gathered per path, window or anchor but a minimum and a maximum, so a
passage in a third of all documents is no burden to a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.llm.columns import free_name, text_or_empty
from quantrail.llm.word_hashes import RUN_BASES, hash_words, run_hashes, slices, split_words
from quantrail.session import materialize

#: Bytes of text handled together; it bounds a task's memory.
SLICE_BYTES = 400_000


def sliding(values: np.ndarray, width: int, lowest: bool) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values."""
    best, span, pick = values, 1, np.minimum if lowest else np.maximum
    while span < width:
        step = min(span, width - span)
        best = pick(best[: len(best) - step], best[step:])
        span += step
    return best


def anchors(hashes: np.ndarray, window: int, run: int) -> np.ndarray:
    """The lowest hash of a run in each window of a text."""
    places = np.arange(len(hashes) - run + 1)
    return sliding(run_hashes(hashes, places, places + run, RUN_BASES[0]), window - run + 1, True)


def long_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of words in 96 bits, as a long and an int."""
    first, second = (run_hashes(hashes, starts, ends, base) for base in RUN_BASES)
    return first.view(np.int64), (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def as_lists(counts: list[int], columns: list[tuple[np.ndarray, ...]], kind: pa.StructType) -> pa.Array:
    """An array of structs per text, from the columns of those that have any."""
    values = [np.concatenate(c) for c in zip(*columns)] or [[]] * kind.num_fields
    flat = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), flat)


def paths_of(text: Column, window: int, run: int) -> Column:
    """The paths of a text: anchor, hash, place of the first window and length."""
    kind = pa.struct({"anchor": pa.int64(), "hash": pa.int64(), "check": pa.int32(), "place": pa.int32(), "length": pa.int32()})

    @F.arrow_udf("array<struct<anchor:bigint,hash:bigint,check:int,place:int,length:int>>")
    def find(texts: pa.Array) -> pa.Array:
        counts, columns = [], []
        for part in slices(texts, SLICE_BYTES):
            words, offsets = split_words(part)
            hashes = hash_words(words)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if b - a < window:
                    counts.append(0)
                    continue
                lowest = anchors(hashes[a:b], window, run)
                places = np.append(0, np.flatnonzero(lowest[1:] != lowest[:-1]) + 1)
                ends = np.append(places[1:], len(lowest))
                counts.append(len(places))
                whole = long_hashes(hashes[a:b], places, ends + window - 1)
                columns.append((lowest[places].view(np.int64), *whole, places.astype(np.int32), (ends - places).astype(np.int32)))
        return as_lists(counts, columns, kind)

    return find(text)


def windows_in(text: Column, paths: Column, window: int) -> Column:
    """The single windows of some paths of a text: hash and place."""
    kind = pa.struct({"hash": pa.int64(), "check": pa.int32(), "place": pa.int32()})

    @F.arrow_udf("array<struct<hash:bigint,check:int,place:int>>")
    def find(texts: pa.Array, spans: pa.Array) -> pa.Array:
        counts, columns, row = [], [], 0
        for part in slices(texts, SLICE_BYTES):
            words, offsets = split_words(part)
            hashes = hash_words(words)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                places = np.flatnonzero(covered(spans[row].values, b - a, 0))
                row += 1
                counts.append(len(places))
                columns.append((*long_hashes(hashes[a:b], places, places + window), places.astype(np.int32)))
        return as_lists(counts, columns, kind)

    return find(text, paths)


def covered(spans: pa.StructArray, n: int, more: int) -> np.ndarray:
    """Which of ``n`` places lie in a span, each made longer by ``more``."""
    places, lengths = (np.asarray(spans.field(k), np.int64) for k in ("place", "length"))
    edges = np.bincount(places, minlength=n + 1) - np.bincount(places + lengths + more, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def without_windows(text: Column, spans: Column, window: int) -> Column:
    """A struct of a text's word count, removed words, and the words kept."""

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows, row = [], 0
        for part in slices(texts, SLICE_BYTES):
            words, offsets = split_words(part)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                removed, mine = repeated[row].values, words.slice(a, b - a)
                row += 1
                if removed is not None and len(removed):
                    mine = mine.filter(pa.array(~covered(removed, b - a, window - 1)))
                rows.append((b - a, b - a - len(mine), " ".join(mine.to_pylist())))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept"],
        )

    return cut(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, run: int = 20) -> DataFrame:
    """``docs`` with a column ``deduplicated``: word counts and the words kept.

    A word goes if a window of ``window`` words that covers it also starts in a
    document with a smaller key.  Windows are judged on the input.  Words are
    separated by ASCII white space and come back joined by one space.  Null and
    short texts lose nothing, nor do rows with a null key.  Rows with equal keys
    never take words from each other, whether their texts are equal or not.  A
    column of that name is replaced.
    """
    # Rows that share a key may differ in text; the tag keeps their places apart.
    # It travels with every window, so it is a short hash.
    tag = free_name(docs, "_tag")
    tagged = docs.withColumn(tag, F.hash(text_or_empty(text)))
    rows = tagged.where(F.col(key).isNotNull())
    every = rows.select(F.col(key).alias("_key"), F.col(tag).alias("_own"), F.inline(paths_of(text_or_empty(text), window, run)))
    in_several = every.groupBy("anchor").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last")).where("_first < _last")
    paths = materialize(every.join(in_several.select("anchor"), "anchor"), "paths")
    firsts = paths.groupBy("hash", "check").agg(F.min("_key").alias("_first"), F.first("anchor").alias("anchor"))
    branches = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", F.lit(True).alias("_branch"))
    marked = firsts.join(branches, "anchor", "left").drop("anchor")
    judged = paths.drop("anchor").join(marked, ["hash", "check"]).where("_first < _key OR _branch")
    judged = materialize(judged.select("_key", "_own", "place", "length", (F.col("_first") < F.col("_key")).alias("_again")), "judged")

    span = F.struct("place", "length")
    open_paths = judged.where("NOT _again").groupBy("_key", "_own").agg(F.collect_list(span).alias("_spans"))
    same_row = (F.col(key) == F.col("_key")) & (F.col(tag) == F.col("_own"))
    on_branches = rows.join(open_paths, same_row)
    windows = on_branches.select("_key", "_own", F.inline(windows_in(text_or_empty(text), F.col("_spans"), window)))
    earliest = windows.groupBy("hash", "check").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last")).where("_first < _last")
    single = windows.join(earliest.drop("_last"), ["hash", "check"]).where("_first < _key")
    repeated = judged.where("_again").drop("_again").unionByName(single.select("_key", "_own", "place", F.lit(1).alias("length")))
    repeated = repeated.groupBy("_key", "_own").agg(F.collect_set(span).alias("_spans"))

    # The rows are shuffled by the same key as above, so Spark moves the texts once.
    placed = rows.join(repeated, same_row, "left")
    alone = tagged.where(F.col(key).isNull()).withColumn("_spans", F.lit(None).cast(repeated.schema["_spans"].dataType))
    columns = [c for c in docs.columns if c.lower() != "deduplicated"]
    both = placed.select(*tagged.columns, "_spans").unionByName(alone)
    return both.select(*columns, without_windows(text_or_empty(text), F.col("_spans"), window).alias("deduplicated"))
