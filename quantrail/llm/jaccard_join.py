"""Groups of texts whose sets of word shingles are nearly equal, by an exact join.

Two texts are linked if their shingle sets have a Jaccard similarity of at least a
given percentage.  Equal sets are one set from the start.  The rest is joined in two
ways, as the size of a set decides which is cheaper:

* **Small sets** list all their subsets of the size that two linked sets must share,
  for each size a partner may have.  Sharing such a subset is the link itself, so a
  subset links all its owners at once, without comparing any pair.
* **Large sets** are found through inverted lists.  A set enters the lists of its
  rarest shingles only, as many as it can lack in a partner and one more, so linked
  sets meet in one list at least.  How rare a shingle is comes from a table of counts
  of fixed size; any order of shingles gives the same links, a good one short lists.
  The shingle's rank bounds what two sets can share, which rules out most pairs.
  Lists are first scanned against their most central set; what is linked by then
  needs no comparison, and all other pairs that the bound allows are compared.

The boundary between small and large is the size at which both ways together look
at the fewest entries.  Groups are the connected components of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty
from quantrail.llm.components import connected_components
from quantrail.llm.word_hashes import RUN_BASES, hash_words, mix, run_hashes, slices, split_words
from quantrail.session import materialize

#: Bytes of text handled together; it bounds a task's memory.
SLICE_BYTES = 400_000

#: Counters of shingles, and the counters in one row of the stored table.
COUNTERS, ROW = 1 << 20, 1 << 14

#: The largest sets that may list their subsets.
LARGEST_SMALL = 30


def shared_at_least(one: int, other: int, percent: int) -> int:
    """The elements that two linked sets of these sizes have in common."""
    return -(-percent * (one + other) // (100 + percent))


def sets_of(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of texts, ascending, and where each text's begin.

    A text of fewer words than a shingle is one shingle, an empty one has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts.cast(pa.string())))
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text]
    runs = run_hashes(hash_words(words), starts, np.minimum(starts + width, offsets[1:][text]), RUN_BASES[0])
    order = np.lexsort((runs, text))
    text, runs = text[order], runs[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))[: len(runs)]
    return runs[new], np.append(0, np.cumsum(np.bincount(text[new], minlength=len(lengths))))


def sums_of(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(np.uint64(0), np.cumsum(values))[offsets])


def scan(width: int):
    """For each text the size and a 128-bit hash of its set; then the shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, none = np.zeros(COUNTERS, np.int64), lambda n, kind: pa.nulls(n, kind)
        for batch in batches:
            row = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                runs, offsets = sets_of(part, width)
                counts += np.bincount((mix(runs) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                hashes = [sums_of(mix(runs ^ np.uint64(salt)), offsets).view(np.int64) for salt in RUN_BASES]
                n = len(part)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, n), "n": pa.array(np.diff(offsets)), "a": pa.array(hashes[0]), "b": pa.array(hashes[1]),
                    "slot": none(n, pa.int64()), "counts": none(n, pa.list_(pa.int64())),
                })
                row += n
        if counts.any():
            n = COUNTERS // ROW
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * ROW, pa.int32()), pa.array(counts))
            empty = {c: none(n, pa.int64()) for c in ("n", "a", "b")}
            yield pa.RecordBatch.from_pydict({"id": none(n, batch.column("id").type), **empty, "slot": pa.array(np.arange(n)), "counts": lists})

    return run


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each slot."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, counts in zip(batch.column("slot").to_pylist(), batch.column("counts")):
            values = counts.values.to_numpy()
            sums[slot] = sums[slot] + values if slot in sums else values
    if sums:
        yield pa.RecordBatch.from_pydict({"slot": list(sums), "counts": [v.tolist() for v in sums.values()]})


def total_counts(parts: DataFrame) -> np.ndarray:
    """The counts of all texts.  The table has a fixed size, so the driver can hold it."""
    counts = np.zeros(COUNTERS, np.int64)
    # One job for all rows; an iterator would start one for each partition.
    rows = parts.repartition("slot").mapInArrow(add_counts, "slot long, counts array<long>").toArrow()
    for slot, row in zip(rows["slot"].to_pylist(), rows["counts"]):
        counts[slot * ROW : (slot + 1) * ROW] = row.values.to_numpy()
    return np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)


def rarest(text: Column, counts: np.ndarray, width: int, percent: int) -> Column:
    """The set's hash, its rarest shingles in order, and the entries in their lists."""
    mean = int(counts.mean())
    kind = pa.struct({"a": pa.int64(), "shingles": pa.list_(pa.int64()), "cost": pa.int64()})

    @F.arrow_udf("struct<a:bigint,shingles:array<bigint>,cost:bigint>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts, SLICE_BYTES):
            runs, offsets = sets_of(part, width)
            sizes = np.diff(offsets)
            common = counts[(mix(runs) % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((runs, common, np.repeat(np.arange(len(part)), sizes)))
            hashes = sums_of(mix(runs ^ np.uint64(RUN_BASES[0])), offsets).view(np.int64)
            ordered, common = runs[order].view(np.int64), np.maximum(common[order] - mean, 1)
            for a, start, size in zip(hashes.tolist(), offsets[:-1].tolist(), sizes.tolist()):
                stop = start + (size - -(-percent * size // 100) + 1 if size else 0)
                rows.append({"a": a, "shingles": ordered[start:stop], "cost": int(common[start:stop].sum())})
        return pa.array(rows, kind)

    return find(text)


def subset_sizes(size: int, largest: int, percent: int) -> list[tuple[int, int, int]]:
    """The sizes of a set and a partner, the smaller first, and what they must share."""
    pairs = ((min(size, other), max(size, other), shared_at_least(size, other, percent)) for other in range(1, largest + 1))
    return [p for p in pairs if p[2] <= p[0]]


@lru_cache(maxsize=1000)
def left_out(size: int, n: int) -> np.ndarray:
    return np.array(list(combinations(range(size), n)), np.int64).reshape(comb(size, n), n)


def subsets(text: Column, largest: int, width: int, percent: int) -> Column:
    """Hashes of the subsets that a small set may share with a partner."""
    kind = pa.list_(pa.struct({"hash": pa.int64(), "check": pa.int64(), "mixed": pa.bool_()}))

    @F.arrow_udf("array<struct<hash:bigint,check:bigint,mixed:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts, SLICE_BYTES):
            runs, offsets = sets_of(part, width)
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                mine, found = [mix(runs[start:stop] ^ np.uint64(salt)) for salt in RUN_BASES], []
                for low, high, shared in subset_sizes(stop - start, largest, percent):
                    gone = left_out(stop - start, stop - start - shared)
                    pair = np.uint64(low * 1000 + high)
                    keys = [mix((m.sum() - m[gone].sum(axis=1, dtype=np.uint64)) ^ mix(pair + np.zeros(1, np.uint64))).view(np.int64) for m in mine]
                    found += [{"hash": x, "check": y, "mixed": low < high} for x, y in zip(*(k.tolist() for k in keys))]
                rows.append(found)
        return pa.array(rows, kind)

    return find(text)


def is_linked(left: Column, right: Column, width: int, percent: int) -> Column:
    """Whether two texts' sets are similar enough, from all their shingles."""

    @F.arrow_udf("boolean")
    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        found, row = [], 0
        for part in slices(lefts, SLICE_BYTES):
            runs, offsets = sets_of(pa.concat_arrays([part, rights.slice(row, len(part))]), width)
            row += len(part)
            for i in range(len(part)):
                one, other = (runs[offsets[k] : offsets[k + 1]] for k in (i, i + len(part)))
                shared = len(one) + len(other) - len(np.union1d(one, other))
                found.append(len(one) > 0 and shared >= shared_at_least(len(one), len(other), percent))
        return pa.array(found, pa.bool_())

    return compare(left, right)


def boundary(costs: list[tuple[int, int, int]], percent: int) -> int:
    """The largest size of small sets, given ``size, sets, entries in their lists``."""

    def total(largest: int) -> int:
        small = sum(n * sum(comb(s, s - shared) for *_, shared in subset_sizes(s, largest, percent)) for s, n, _ in costs if s <= largest)
        return small + sum(cost for s, _, cost in costs if 100 * s > percent * largest)

    return min(range(LARGEST_SMALL + 1), key=total)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """``key, n_shingles, group``: the size of each text's set and the smallest key linked to it.

    Words are separated by ASCII white space and compared without regard to the case
    of A to Z.  A text of fewer than ``width`` words is one shingle; a null or empty
    one has none and is linked with nothing.  Rows with equal keys give one row, with
    the links of all their texts and the size of the largest; null keys are left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = materialize(texts.mapInArrow(scan(width), f"id {id_type}, n long, a long, b long, slot long, counts array<long>"), "sets")
    sets = scanned.where("slot IS NULL").select("id", "n", "a", "b")
    counts = total_counts(scanned.where("slot IS NOT NULL").select("slot", "counts"))
    firsts = materialize(sets.where("n > 0").groupBy("n", "a", "b").agg(F.min("id").alias("first")), "firsts")
    copies = sets.join(firsts, ["n", "a", "b"]).where("id != first").select(F.col("id").alias("x"), F.col("first").alias("y"))

    ranked = texts.select("id", rarest(F.col("text"), counts, width, percent).alias("own")).select("id", "own.*")
    ranked = materialize(ranked.join(firsts.select(F.col("first").alias("id"), "a", "n"), ["id", "a"]), "rarest")
    by_size = ranked.where(F.col("n") <= 2 * LARGEST_SMALL).groupBy("n").agg(F.count(F.lit(1)), F.sum("cost")).collect()
    largest = boundary([tuple(r) for r in by_size], percent)

    small = texts.join(firsts.where(F.col("n") <= largest).select(F.col("first").alias("id"), "n"), "id")
    entries = ranked.where(100 * F.col("n") > percent * largest).select("id", "n", F.posexplode("shingles").alias("rank", "shingle"))
    links = linked_by_subsets(small, largest, width, percent).unionByName(linked_by_lists(entries, texts, width, percent))
    groups = connected_components(links.unionByName(copies), "x", "y")
    named = sets.join(groups, F.col("id") == F.col("node"), "left")
    return named.groupBy(F.col("id").alias(key)).agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("group"))


def linked_by_subsets(small: DataFrame, largest: int, width: int, percent: int) -> DataFrame:
    """Links ``x, y`` from each small set to the first one that shares a subset.

    A subset for sets of two sizes only links its owners if both sizes are there.
    """
    owned = materialize(small.select("id", "n", F.inline(subsets(F.col("text"), largest, width, percent))), "subsets")
    lowest = owned.groupBy("hash", "check").agg(F.min("id").alias("y"), F.max("id").alias("last"), F.min("n").alias("low"), F.max("n").alias("high"), F.first("mixed").alias("mixed"))
    lowest = lowest.where("y < last AND (low < high OR NOT mixed)").select("hash", "check", "y")
    return owned.join(lowest, ["hash", "check"]).where("id != y").select(F.col("id").alias("x"), "y").distinct()


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets can share enough, given the rank of a shingle in both.

    Ranked before it are only shingles that are not shared, or that bring the sets
    together in another list.
    """
    shared = F.ceil(percent * (F.col(f"{one}.n") + F.col(f"{other}.n")) / (100 + percent))
    return F.least(F.col(f"{one}.n") - F.col(f"{one}.rank"), F.col(f"{other}.n") - F.col(f"{other}.rank")) >= shared


def linked_by_lists(entries: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``x, y`` between sets that meet in the lists of their rarest shingles."""
    several = entries.groupBy("shingle").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    lists = materialize(entries.join(several.select("shingle"), "shingle").select("shingle", F.struct("id", "n", "rank").alias("own")), "lists")
    met = materialize(texts.join(lists.select("own.id").distinct(), "id", "left_semi"), "texts")

    def compared(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.greatest("own.id", "other.id").alias("x"), F.least("own.id", "other.id").alias("y")).distinct()
        left, right = met.select(F.col("id").alias("x"), F.col("text").alias("left")), met.select(F.col("id").alias("y"), F.col("text").alias("right"))
        with_texts = ends.join(left, "x").join(right, "y")
        return materialize(with_texts.select("x", "y", is_linked(F.col("left"), F.col("right"), width, percent).alias("linked")), "compared")

    central = lists.groupBy("shingle").agg(F.min_by("own", F.struct("own.rank", "own.id")).alias("other"))
    first = compared(lists.join(central, "shingle").where("own.id != other.id").where(may_link("own", "other", percent)))
    links = first.where("linked").select("x", "y")
    groups = connected_components(links, "x", "y")
    named = lists.join(groups, F.col("own.id") == F.col("node"), "left").select("shingle", "own", F.coalesce("component", "own.id").alias("group"))
    mixed = named.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_lists = materialize(named.join(mixed.select("shingle"), "shingle"), "lists")
    others = open_lists.select("shingle", F.col("own").alias("other"), F.col("group").alias("other_group"))
    pairs = open_lists.join(others, "shingle").where("group < other_group").where(may_link("own", "other", percent))
    return links.unionByName(compared(pairs).where("linked").select("x", "y"))
