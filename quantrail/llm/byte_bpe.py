"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Spark splits each text into words, and every Arrow batch of words is one small
corpus.  Its distinct words are laid out side by side, an inverted index maps
each mergeable token pair to the positions where it occurs, and the merges are
replayed over all words at once in rank order.  A merge touches only its own
positions and their neighbours.  The result equals encoding each word alone:
the lowest rank first, and the leftmost pair among equals.

The vocabulary travels to the tasks with the function (under 1 MB for 50,000
tokens), so executors need no file of their own.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quantrail.llm.columns import text_or_empty

#: Splits a text into the words that are encoded separately.  The flag makes
#: ``\s`` mean Unicode white space.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Bytes of distinct words replayed together; it bounds a task's memory.
REPLAY_BYTES = 2_000_000

NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class Merges:
    """A vocabulary with its mergeable pairs in a sorted lookup table."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        rank_of = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.size = max(rank_of.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in rank_of.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([rank_of[bytes([b])] for b in range(256)], np.int32)
        found = [
            (rank_of[token[:cut]], rank_of[token[cut:]], rank)
            for token, rank in rank_of.items()
            for cut in range(1, len(token))
            if token[:cut] in rank_of and token[cut:] in rank_of
        ]
        left, right, merged = (np.array(x, np.int64) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        keys = left * (self.size + 1) + right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merged = np.append(merged[order], NONE).astype(np.int32)
        #: Tokens that can join a neighbour at a lower rank than their own.
        #: Their merges are replayed one per word, as order matters there.
        self.careful = set(left[merged < left].tolist()) | set(right[merged < right].tolist())

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair joined, or NONE."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.merged[at], NONE)


@lru_cache(maxsize=4)
def merges_of(ranks: bytes) -> Merges:
    return Merges(ranks)


def replay(merges: Merges, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode words given as concatenated bytes; return ids and ids per word."""
    # A boundary slot before each word and after the last one stops merges.
    n, words = len(data), len(lengths)
    word = np.repeat(np.arange(words, dtype=np.int32), lengths)
    slot = np.arange(n, dtype=np.int32) + word + 1
    token = np.full(n + words + 1, merges.size, np.int32)
    token[slot] = merges.byte_ids[data]
    owner = np.full(len(token), -1, np.int32)
    owner[slot] = word
    after = np.arange(1, len(token) + 1, dtype=np.int32)
    before = np.arange(-1, len(token) - 1, dtype=np.int32)
    rank = np.full(len(token), NONE, np.int32)
    rank[:-1] = merges.of(token[:-1], token[1:])

    live = np.flatnonzero(rank != NONE)
    live = live[np.argsort(rank[live], kind="stable")]
    starts = np.flatnonzero(np.diff(rank[live], prepend=-1))
    # The positions at the start stay packed; those of later pairs are few.
    packed = {int(rank[p[0]]): p for p in np.split(live, starts[1:])} if len(live) else {}
    index: dict[int, list[int]] = {merged: [] for merged in packed}
    queue = sorted(index)
    while queue:
        merged = heapq.heappop(queue)
        at = np.array(index.pop(merged), np.int32)
        if merged in packed:
            at = np.concatenate([packed.pop(merged).astype(np.int32), at])
        at = np.unique(at[rank[at] == merged])
        if not len(at):
            continue
        if len(at) > 1:
            if merged in merges.careful:
                first = np.diff(owner[at], prepend=-1) != 0
            else:
                # In a run of overlapping pairs every second one merges.
                run = np.append(False, after[at[:-1]] == at[1:])
                if run.any():
                    place = np.arange(len(at))
                    first = (place - np.maximum.accumulate(np.where(run, 0, place))) % 2 == 0
                else:
                    first = ~run
            if not first.all():
                index[merged] = at[~first].tolist()
                heapq.heappush(queue, merged)
                at = at[first]
        gone = after[at]
        following = after[gone]
        token[at] = merged
        token[gone] = -1
        rank[gone] = NONE
        after[at] = following
        before[following] = at
        left = before[at]
        rank[at] = merges.of(token[at], token[following])
        rank[left] = merges.of(token[left], token[at])
        touched = np.concatenate([at, left])
        touched = touched[rank[touched] != NONE]
        for r, p in zip(rank[touched].tolist(), touched.tolist()):
            if r in index:
                index[r].append(p)
            else:
                index[r] = [p]
                heapq.heappush(queue, r)
    kept = (token >= 0) & (owner >= 0)
    return token[kept], np.bincount(owner[kept], minlength=words)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def flat_words(words: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Offsets of each row's words, and all words with repeats coded once."""
    offsets = words.offsets.to_numpy()
    return offsets - offsets[0], words.flatten().dictionary_encode()


def word_bytes(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words, concatenated, and the length of each."""
    distinct = distinct.cast(pa.large_binary())
    _, offsets, data = distinct.buffers()
    bounds = np.frombuffer(offsets, np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], np.diff(bounds)


def encode_words(merges: Merges, words: pa.Array) -> pa.Array:
    """Token ids of each row of an array of word lists."""
    offsets, coded = flat_words(words)
    data, lengths = word_bytes(coded.dictionary)
    ends = np.cumsum(lengths)
    parts, done = [], 0
    while done < len(lengths):
        begin = ends[done] - lengths[done]
        stop = max(done + 1, int(np.searchsorted(ends, begin + REPLAY_BYTES, "right")))
        parts.append(replay(merges, data[begin : ends[stop - 1]], lengths[done:stop]))
        done = stop
    if not parts:
        return pa.array([[]] * len(words), pa.list_(pa.int32()))
    ids, counts = (np.concatenate(x) for x in zip(*parts))
    begins = np.cumsum(counts) - counts
    codes = coded.indices.to_numpy()
    row_ends = np.append(0, np.cumsum(counts[codes]))[offsets]
    # Rows are gathered a slice at a time: the positions take more room than the ids.
    step = 1_000_000
    flat = np.concatenate(
        [ids[ranges(begins[c], counts[c])] for c in (codes[i : i + step] for i in range(0, len(codes), step))]
    )
    return pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.array(flat, pa.int32()))


def encode(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of each text, as an array of ints.

    ``ranks`` is the content of a rank file (see ``read_ranks``).  Special
    tokens are ordinary text.  A null or empty text has no ids.  Rows are
    independent: repeated rows get equal ids.
    """

    @F.arrow_udf("array<int>")
    def ids_of(words: pa.Array) -> pa.Array:
        return encode_words(merges_of(ranks), words)

    return ids_of(F.regexp_extract_all(text_or_empty(text), F.lit(pattern), F.lit(0)))


def joined_tokens(merges: Merges, ids: pa.Array) -> Iterator[bytes]:
    """The bytes that each row's ids stand for."""
    offsets, flat = ids.offsets.to_numpy(), ids.values
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield b"".join(map(merges.tokens.__getitem__, flat[a:b].to_numpy().tolist()))


def decode(ids: str | Column, ranks: bytes) -> Column:
    """The bytes that each array of token ids stands for; null ids give none."""

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        return pa.array(joined_tokens(merges_of(ranks), ids), pa.binary())

    ids = F.col(ids) if isinstance(ids, str) else ids
    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of each text's token ids and the SHA-256 of the bytes they decode to.

    Both ways in one worker take half the memory of ``encode`` followed by ``decode``.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded_sha256:string>")
    def there_and_back(words: pa.Array) -> pa.Array:
        ids = encode_words(merges_of(ranks), words)
        digests = pa.array((hashlib.sha256(b).hexdigest() for b in joined_tokens(merges_of(ranks), ids)), pa.string())
        return pa.StructArray.from_arrays([ids, digests], names=["ids", "decoded_sha256"])

    return there_and_back(F.regexp_extract_all(text_or_empty(text), F.lit(pattern), F.lit(0)))
