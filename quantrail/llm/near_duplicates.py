"""Groups of near-duplicate texts by ProbMinHash, banding and verification.

A text is a bag of five-word shingles.  Each shingle sends points to the slots
of a signature as a Poisson process whose rate is its frequency, and each slot
keeps the shingle that arrives first.  The share of equal slots estimates the
probability Jaccard similarity of two texts.  A shingle stops as soon as it is
later than every slot's first point, so most shingles are looked at once.

Texts whose signatures agree in a whole band share a bucket.  Exact copies are
one text from the start.  Each text is first compared, on the texts themselves,
with the pivot that meets most other texts in buckets: among copies edited apart
from one original that is the original, which all of them resemble.  Links become
groups through connected components.

Buckets that still hold several groups are crowded with texts that resemble each other
too little, such as copies with many edits.  Most of their pairs are ruled out without
a look: texts that are similar enough share one of their rarest shingles, those that
come first when all shingles are ordered by how many texts have them.  The weight of the
shingles before the shared one bounds the similarity of the pair, which rules out copies
that have nothing in common but their original.  Only the other pairs are compared.  The
bands are handled in portions: a later one only looks at buckets
that hold several of the groups found so far, which spares large groups most of their
bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty
from quantrail.llm.components import connected_components
from quantrail.llm.jaccard_join import COUNTERS, ROW, total_counts
from quantrail.llm.key_filter import possible
from quantrail.llm.word_hashes import RUN_BASES, hash_words, mix, run_hashes, slices, split_words
from quantrail.session import materialize

SHINGLE = 5

#: Bands and the slots in each.  Texts of similarity 0.8 share a bucket with
#: probability 0.9998, those of similarity 0.4 with probability 0.11.
BANDS, ROWS = 28, 6

#: Bands handled together.
PORTION = 14

#: Bytes of text handled together; it bounds a task's memory.
SLICE_BYTES = 400_000


def shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of each distinct shingle of texts.

    A text of fewer than five words is one shingle, an empty one has none.
    """
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text]
    runs = run_hashes(hashes, starts, np.minimum(starts + SHINGLE, offsets[1:][text]), RUN_BASES[0])
    _, at, weight = np.unique(mix(runs ^ mix(text.astype(np.uint64))), return_index=True, return_counts=True)
    return text[at], runs[at], weight


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The ProbMinHash signature of each text, one row of ``slots`` shingles."""
    first = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, np.uint64)
    time = np.zeros(len(text))
    point = 0
    while len(text):
        point += 1
        random = mix(shingle + np.uint64(point * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / weight
        slot = text * slots + (mix(random) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = shingle[won]
        on = time < first.reshape(n_texts, slots).max(axis=1)[text]
        text, shingle, weight, time = text[on], shingle[on], weight[on], time[on]
    return winner.reshape(n_texts, slots)


def bands_of(text: Column) -> Column:
    """One bucket number per band for each text; none for an empty text."""

    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for part in slices(texts, SLICE_BYTES):
            words, offsets = split_words(part)
            found = signatures(*shingles(hash_words(words), offsets), len(part), BANDS * ROWS)
            bands = np.zeros((len(part), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(RUN_BASES[1]) + found[:, row::ROWS])
            rows += [b if n else [] for b, n in zip(bands.view(np.int64), np.diff(offsets))]
        return pa.array(rows, pa.list_(pa.int64()))

    return find(text)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """The similarity of two bags, given the frequencies of all their elements."""
    with np.errstate(divide="ignore"):
        ratio, at = np.unique(y / x, return_inverse=True)
    below = np.cumsum(np.bincount(at, x, len(ratio)))
    above = y.sum() - np.cumsum(np.bincount(at, y, len(ratio)))
    both = (x > 0) & (y > 0)
    return float((1 / (below[at[both]] / x[both] + above[at[both]] / y[both])).sum())


def similarity(left: Column, right: Column) -> Column:
    """The probability Jaccard similarity of two texts' shingles."""

    @F.arrow_udf("double")
    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        found, row = [], 0
        for part in slices(lefts, SLICE_BYTES):
            texts = pa.concat_arrays([part, rights.slice(row, len(part))])
            row += len(part)
            words, offsets = split_words(texts)
            text, shingle, weight = shingles(hash_words(words), offsets)
            order = np.argsort(text, kind="stable")
            shingle, weight = shingle[order], weight[order].astype(float)
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            bags = [slice(a, b) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            for one, other in zip(bags[: len(part)], bags[len(part) :]):
                distinct, at = np.unique(np.concatenate([shingle[one], shingle[other]]), return_inverse=True)
                n = one.stop - one.start
                x, y = np.bincount(at[:n], weight[one], len(distinct)), np.bincount(at[n:], weight[other], len(distinct))
                found.append(probability_jaccard(x, y) if len(distinct) else 0.0)
        return pa.array(found, pa.float64())

    return compare(left, right)


def group_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``key, group``: the group of each document, named by its smallest key.

    Documents are linked if their texts are equal or at least ``threshold``
    similar, and groups are the connected components.  A null or empty text is
    alone in its group.  Rows with equal keys give one row, with the group of
    any of their texts; null keys are left out.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    sketches = materialize(texts.select("id", F.md5(F.col("text").cast("binary")).alias("copy"), bands_of(F.col("text")).alias("bands")), "sketches")
    filled = sketches.where(F.size("bands") > 0)
    firsts = materialize(filled.groupBy("copy").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "firsts")
    named, tested = firsts.groupBy("first").agg(F.min("first").alias("group")), None
    for start in range(1, BANDS + 1, PORTION):
        members = materialize(shared_buckets(firsts, start).join(named, "first"), "members")
        mixed = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
        met = F.sum("size").over(Window.partitionBy("first"))
        buckets = materialize(members.join(mixed.select("bucket", "size"), "bucket").select("bucket", "first", "group", met.alias("met")), "buckets")
        compared_texts = possible(texts, "id", buckets.select(F.col("first").alias("id")))
        merged, tested = merged_groups(buckets, materialize(compared_texts, "texts"), threshold, tested)
        named = named.join(merged, "group", "left").select("first", F.coalesce("merged", "group").alias("group"))
    links = named.where("first != group").select(F.col("first").alias("a"), F.col("group").alias("b"))
    copies = filled.join(firsts.select("copy", "first"), "copy").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(links.unionByName(copies), "a", "b")
    every = sketches.select("id").distinct().join(groups, F.col("id") == F.col("node"), "left")
    return every.groupBy(F.col("id").alias(key)).agg(F.min(F.coalesce("component", "id")).alias("group"))


def shared_buckets(firsts: DataFrame, start: int) -> DataFrame:
    """``bucket, first`` of a portion of the bands, for buckets with more than one text.

    Most buckets hold one text only; their rows are dropped where they are.
    """
    members = firsts.select("first", F.explode(F.slice("bands", start, PORTION)).alias("bucket"))
    shared = materialize(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket"), "shared")
    return possible(members, "bucket", shared).join(shared, "bucket")


def merged_groups(buckets: DataFrame, texts: DataFrame, threshold: float, tested: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``group, merged``: each group that became part of another, and all pairs tested.

    ``buckets`` holds ``bucket, first, group, met``, the last being how many texts
    ``first`` meets in its buckets; pairs in ``tested`` are not compared again.
    """
    grouped = buckets.withColumn("before", F.col("group"))
    for find in (pivot_pairs, lambda g: rare_pairs(g, texts, threshold)):
        pairs = find(grouped)
        if tested is not None:
            pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
        compared = compare_pairs(pairs, texts)
        tested = compared if tested is None else tested.unionByName(compared)
        # The margin is for rounding only.
        links = compared.where(F.col("similarity") >= threshold - 1e-9)
        if not links.isEmpty():
            merged = connected_components(links, "group_a", "group_b")
            named = grouped.join(merged, F.col("group") == F.col("node"), "left")
            grouped = materialize(named.select("bucket", "first", "before", "met", F.coalesce("component", "group").alias("group")), "groups")
    return grouped.where("before != group").select(F.col("before").alias("group"), F.col("group").alias("merged")).distinct(), tested


def pivot_pairs(grouped: DataFrame) -> DataFrame:
    """Each text and the pivot of its buckets that meets most texts, if in another group."""
    order = F.struct(-F.col("met"), F.xxhash64("first"))
    own = F.struct("first", "group")
    pivots = (
        grouped.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min_by(own, order).alias("pivot"), F.min(order).alias("order"))
        .where("low < high")
    )
    pairs = grouped.join(pivots.drop("low", "high"), "bucket").where("group != pivot.group").select(own.alias("own"), "pivot", "order")
    return ordered_pairs(pairs.groupBy("own").agg(F.min_by("pivot", "order").alias("pivot")), "own", "pivot")


def rare_pairs(grouped: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts that share a crowded bucket and a rare shingle, may be similar and have no common group."""
    crowded = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = grouped.join(crowded.select("bucket"), "bucket").groupBy("first", "group").agg(F.collect_set("bucket").alias("buckets"))
    open_texts = materialize(texts.join(members, F.col("id") == F.col("first")).select("first", "group", "buckets", "text"), "open")
    counts = total_counts(open_texts.select("text").mapInArrow(count_shingles, "slot long, counts array<long>"))
    entries = open_texts.select("first", "group", "buckets", F.inline(rarest_shingles(F.col("text"), counts, threshold)))
    entries = materialize(entries.select("shingle", F.struct("first", "group", "buckets", "place").alias("own")), "rare")
    # Copies of one text have few different places, so this looks at few rows for each entry.
    places = entries.groupBy("shingle", F.struct("own.place").alias("other")).agg(F.min("own.group").alias("low"), F.max("own.group").alias("high"))
    own, other = entries.alias("e"), places.alias("p")
    partner = (F.col("e.shingle") == F.col("p.shingle")) & F.expr("low != own.group OR high != own.group") & may_be_similar("own", "other", threshold)
    met = materialize(own.join(other, partner, "left_semi"), "met")
    together = F.expr("own.group < other.group AND arrays_overlap(own.buckets, other.buckets)") & may_be_similar("own", "other", threshold)
    return ordered_pairs(met.join(met.withColumnRenamed("own", "other"), "shingle").where(together), "own", "other")


def may_be_similar(one: str, other: str, threshold: float) -> Column:
    """Whether two texts can be similar enough, given the places of their first common shingle.

    If they share the parts x and y of their weights, similarity is 1 / (1/x + 1/y - 1) at
    most.  A text shares nothing before its place, and no more shingles than the other one
    has left.
    """

    def inverse(a: str, b: str) -> Column:
        lost = F.greatest(F.col(f"{a}.place.before"), F.col(f"{a}.place.distinct") - F.col(f"{b}.place.distinct") + F.col(f"{b}.place.rank"))
        return F.col(f"{a}.place.total") / (F.col(f"{a}.place.total") - lost)

    return inverse(one, other) + inverse(other, one) <= 1 + 1 / threshold + 1e-9


def slots_of(shingle: np.ndarray) -> np.ndarray:
    return (mix(shingle) % np.uint64(COUNTERS)).astype(np.int64)


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each shingle, in a table of fixed size."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch.column("text"), SLICE_BYTES):
            words, offsets = split_words(part)
            counts += np.bincount(slots_of(shingles(hash_words(words), offsets)[1]), minlength=COUNTERS)
    if counts.any():
        n = COUNTERS // ROW
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * ROW, pa.int32()), pa.array(counts))
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.arange(n)), "counts": lists})


def rarest_shingles(text: Column, counts: np.ndarray, threshold: float) -> Column:
    """The shingles of each text that come first by their counts, with their places.

    A place tells the weight and number of the shingles before, and of all.  If two
    similar texts' first common shingle came later, one would lack too much.
    """
    place = ["before", "rank", "total", "distinct"]
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.struct([(name, pa.int64()) for name in place]))]))

    @F.arrow_udf("array<struct<shingle:bigint,place:struct<before:bigint,rank:bigint,total:bigint,distinct:bigint>>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [pa.array([], kind)]
        for part in slices(texts, SLICE_BYTES):
            words, offsets = split_words(part)
            owner, shingle, weight = shingles(hash_words(words), offsets)
            order = np.lexsort((shingle, counts[slots_of(shingle)], owner))
            owner, shingle, weight = owner[order], shingle[order].view(np.int64), weight[order]
            distinct = np.bincount(owner, minlength=len(part))
            total = np.bincount(owner, weight, minlength=len(part)).astype(np.int64)
            start = (np.cumsum(distinct) - distinct)[owner]
            before = np.cumsum(weight) - weight
            before -= before[start]
            rare = before <= (1 - threshold + 1e-9) * total[owner]
            values = [before, np.arange(len(owner)) - start, total[owner], distinct[owner]]
            places = pa.StructArray.from_arrays([pa.array(v[rare], pa.int64()) for v in values], place)
            ends = np.append(0, np.cumsum(np.bincount(owner[rare], minlength=len(part))))
            rows = pa.StructArray.from_arrays([pa.array(shingle[rare]), places], ["shingle", "place"])
            found.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
        return pa.concat_arrays(found)

    return find(text)


def ordered_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct ``a, b, group_a, group_b`` of pairs of ``first, group``, the smaller text first."""
    both = pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    return both.select(F.col("a.first").alias("a"), F.col("b.first").alias("b"), F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b")).distinct()


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` of texts ``a`` and ``b`` with their ``similarity``."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").withColumn("similarity", similarity(F.col("left"), F.col("right")))
    return materialize(compared.drop("left", "right"), "compared")
