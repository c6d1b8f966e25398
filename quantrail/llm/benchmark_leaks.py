"""Documents that contain test items of a benchmark.

The test items form a BM25 index, and every passage of every document is a query
against it.  Item scores are relative to the item's own best score, so one
threshold fits all.  As in block-max WAND, each block of items knows the most
that a term can add to any item in it; a passage skips every block whose sum of
such bounds stays below the threshold, and only the rest is scored.  What scores
high enough must also share word triples with the item's question (its beginning)
and with its answer (its end).

Passages overlap so that an item is always whole in one of them.  Items of very
different lengths are searched with passages of different lengths.  The index is
built in parts of bounded size, so a large benchmark takes more passes over the
documents, not more memory.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quantrail.llm.byte_bpe import ranges
from quantrail.llm.columns import text_or_empty

#: BM25's saturation of repeated terms and its weight of text length.
K1, B = 1.2, 0.75

#: Items in one block, words in the shortest passage step, words in one part.
BLOCK_ITEMS = 8
SHORTEST_STEP = 64
PART_WORDS = 1_000_000

#: Words of documents searched together; it bounds a task's memory.
SEARCH_WORDS = 1_000_000

#: The share of an item's last words that counts as its answer.
ANSWER_SHARE = 0.25


#: Stripped from both ends of a word.
PUNCTUATION = string.punctuation + "“”„‘’‚«»‹›…–—¿¡·•"


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The lower-case words of each text without punctuation around them.

    A word of punctuation only stays as an empty term.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    terms = pc.utf8_trim(words.flatten(), characters=PUNCTUATION)
    offsets = words.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), terms)


def terms_of(text: str | Column) -> Column:
    """The terms of each text, as an array of strings."""

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return split_terms(texts)

    return split(text_or_empty(text))


def triples(terms: np.ndarray, size: int) -> np.ndarray:
    """Each three consecutive terms as one number; unknown terms give none.

    Fewer than three terms are padded and give one number.
    """
    terms = terms.astype(np.int64)
    if len(terms) < 3:
        terms = np.append(terms, np.full(3 - len(terms), size))
    a, b, c = terms[:-2], terms[1:-1], terms[2:]
    known = (a >= 0) & (b >= 0) & (c >= 0)
    return ((a * (size + 1) + b) * (size + 1) + c)[known]


@dataclass
class Block:
    """The postings of up to BLOCK_ITEMS items."""

    terms: np.ndarray
    weights: np.ndarray
    item: np.ndarray
    items: list[int]


@dataclass
class Level:
    """The items that fit passages of two steps, in blocks.

    ``starts`` gives each term's postings in ``block`` and ``bound``: the blocks
    it can lift over the threshold and the most it adds to an item there.  The
    most frequent terms of an item, worth at most half the threshold, have no
    postings; ``rest`` is the most they add in each block.
    """

    blocks: list[Block]
    starts: np.ndarray
    block: np.ndarray
    bound: np.ndarray
    rest: np.ndarray


class ItemIndex:
    """A BM25 index of test items given as lists of words."""

    def __init__(self, items: list[list[str]], items_with: dict[str, int], n_items: int, mean_length: float, threshold: float):
        self.threshold = threshold
        self.vocabulary = pa.array(sorted({w for words in items for w in words}), pa.string())
        self.size = len(self.vocabulary)
        number = {w: i for i, w in enumerate(self.vocabulary.to_pylist())}
        self.items = [np.array([number[w] for w in words], np.int64) for words in items]
        df = np.array([items_with[w] for w in number], float)
        idf = np.log1p((n_items - df + 0.5) / (df + 0.5))
        step_of = [max(SHORTEST_STEP, 1 << (len(x) - 1).bit_length()) for x in self.items]
        self.levels = {
            step: self.level([i for i, s in enumerate(step_of) if s == step], idf, mean_length) for step in sorted(set(step_of))
        }

    def level(self, members: list[int], idf: np.ndarray, mean_length: float) -> Level:
        blocks, postings, rest = [], [], []
        for first in range(0, len(members), BLOCK_ITEMS):
            items = members[first : first + BLOCK_ITEMS]
            terms, weights, place, most = [], [], [], {}
            frequent = 0.0
            for at, i in enumerate(items):
                t, count = np.unique(self.items[i], return_counts=True)
                score = idf[t] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(self.items[i]) / mean_length))
                t, score = t[np.argsort(idf[t], kind="stable")], score[np.argsort(idf[t], kind="stable")] / score.sum()
                cut = int(np.searchsorted(np.cumsum(score), self.threshold / 2, "right"))
                frequent = max(frequent, float(score[:cut].sum()))
                for term, weight in zip(t[cut:].tolist(), score[cut:].tolist()):
                    most[term] = max(weight, most.get(term, 0.0))
                terms.append(t)
                weights.append(score)
                place.append(np.full(len(t), at))
            postings += [(term, len(blocks), weight) for term, weight in most.items()]
            blocks.append(Block(*map(np.concatenate, (terms, weights, place)), items))
            rest.append(frequent)
        term, block, bound = map(np.array, zip(*sorted(postings)))
        return Level(blocks, np.searchsorted(term, np.arange(self.size + 1)), block, bound, np.array(rest))

    def search(self, words: np.ndarray, offsets: np.ndarray, overlap: float) -> dict[tuple[int, int], tuple[float, float]]:
        """``(text, item) -> (score, overlap)`` for texts given as term numbers.

        ``words`` holds the texts one after another, -1 for words of no item,
        and text ``i`` ends at ``offsets[i + 1]``.
        """
        found: dict[tuple[int, int], tuple[float, float]] = {}
        seen = np.zeros(self.size + 1, bool)
        text_at = np.flatnonzero(words >= 0)
        for step, level in self.levels.items():
            # Passages begin every step words and are two steps long.
            passages = np.maximum(1, -(-np.diff(offsets) // step) - 1)
            first = np.cumsum(passages) - passages
            n = np.diff(level.starts)[words[text_at]]
            at = np.repeat(text_at[n > 0], n[n > 0])
            posting = ranges(level.starts[words[text_at[n > 0]]], n[n > 0])
            text = np.searchsorted(offsets, at, "right") - 1
            later = (at - offsets[text]) // step
            last = passages[text] - 1
            # A word lies in the passage that begins in its step and in the one before.
            here = np.concatenate([first[text] + np.minimum(later, last), (first[text] + later - 1)[(later > 0) & (later <= last)]])
            posting = np.concatenate([posting, posting[(later > 0) & (later <= last)]])
            pairs, where = np.unique(here * len(level.blocks) + level.block[posting], return_inverse=True)
            most = np.bincount(where, level.bound[posting], len(pairs)) + level.rest[pairs % len(level.blocks)]
            for pair in pairs[most >= self.threshold - 1e-9].tolist():
                passage, block = divmod(pair, len(level.blocks))
                t = int(np.searchsorted(first, passage, "right")) - 1
                begin = offsets[t] + (passage - first[t]) * step
                part = words[begin : min(begin + 2 * step, offsets[t + 1])]
                seen[part] = True
                seen[-1] = False
                block = level.blocks[block]
                scores = np.bincount(block.item, block.weights * seen[block.terms])
                seen[part] = False
                for i in np.flatnonzero(scores >= self.threshold - 1e-9).tolist():
                    shared, key = self.shared(block.items[i], part), (t, block.items[i])
                    if shared >= overlap and (scores[i], shared) > found.get(key, (0, 0)):
                        found[key] = (float(scores[i]), shared)
        return found

    def shared(self, item: int, passage: np.ndarray) -> float:
        """The share of word triples found, of question or answer if lower."""
        words = self.items[item]
        cut = len(words) - max(3, round(ANSWER_SHARE * len(words)))
        parts = [words[: cut + 2], words[cut:]] if cut > 0 else [words]
        there = triples(passage, self.size)
        if len(words) < 3:
            n = len(words)
            runs = np.lib.stride_tricks.sliding_window_view(passage, n) if len(passage) >= n else np.zeros((0, n))
            return float((runs == words).all(axis=1).any())
        return min(float(np.isin(triples(part, self.size), there).mean()) for part in parts)


def build_indexes(benchmark: DataFrame, threshold: float, key: str = "item_id", text: str = "text") -> list[tuple[list, ItemIndex]]:
    """The index in parts of about PART_WORDS words, each with its item keys.

    Statistics of terms cover all items.  Items without words are left out.
    """
    items = benchmark.select(F.col(key).alias("key"), terms_of(text).alias("terms")).where(F.exists("terms", lambda t: t != ""))
    n_items, n_words = items.agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    if not n_items:
        return []
    n_parts = -(-n_words // PART_WORDS)
    with_term = items.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    indexes = []
    for part in range(n_parts):
        mine = items.where(F.pmod(F.xxhash64("terms"), F.lit(n_parts)) == part)
        rows = sorted(mine.collect(), key=lambda r: (r["key"] is None, r["key"], r["terms"]))
        if rows:
            own = mine.select(F.explode("terms").alias("term")).distinct()
            counts = {r["term"]: r["count"] for r in with_term.join(own, "term").collect()}
            indexes.append(([r["key"] for r in rows], ItemIndex([r["terms"] for r in rows], counts, n_items, n_words / n_items, threshold)))
    return indexes


def leaks_in(texts: pa.Array, keys: pa.Array, index: ItemIndex, overlap: float, item_key: str) -> pa.Array:
    """The items found in each text."""
    words = split_terms(texts)
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    terms = pc.fill_null(pc.index_in(words.flatten(), value_set=index.vocabulary), -1).to_numpy()
    found, row = {}, 0
    while row < len(words):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEARCH_WORDS, "right")) - 1)
        part = index.search(terms[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], overlap)
        found |= {(row + text, item): value for (text, item), value in part.items()}
        row = stop
    rows = sorted(found)
    per_row = np.bincount([row for row, _ in rows], minlength=len(words)) if rows else np.zeros(len(words), int)
    values = pa.StructArray.from_arrays(
        [
            keys.take(pa.array([item for _, item in rows], pa.int64())),
            pa.array([found[r][0] for r in rows], pa.float64()),
            pa.array([found[r][1] for r in rows], pa.float64()),
        ],
        names=[item_key, "score", "overlap"],
    )
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_row)), pa.int32()), values)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", threshold: float = 0.6, overlap: float = 0.6
) -> DataFrame:
    """``docs`` with a column ``leaks``: the test items that each text contains.

    An array of structs of the item's key, its relative BM25 score and the share
    of its word triples found; empty for a clean, empty or null text.  All items
    that reach both limits are listed, also those with a null or repeated key.  A
    column of that name is replaced.
    """
    kind = f"array<struct<{item_key}:{dict(benchmark.dtypes)[item_key]},score:double,overlap:double>>"
    key_type = to_arrow_type(benchmark.schema[item_key].dataType)
    parts = []
    for keys, index in build_indexes(benchmark, threshold, item_key):

        def search(texts: pa.Array, keys=keys, index=index) -> pa.Array:
            return leaks_in(texts, pa.array(keys, key_type), index, overlap, item_key)

        parts.append(one_column_udf(search, kind)(text_or_empty(text)))
    return docs.withColumn("leaks", F.concat(*parts) if parts else F.array().cast(kind))


def one_column_udf(function, kind: str):
    """An Arrow function of one column; closures keep their own arguments."""

    @F.arrow_udf(kind)
    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    return apply
