"""Hashes of words and of word runs, for whole Arrow batches of texts.

A run's hash is a polynomial of its words' hashes, so every run of a text comes
from one running sum.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers for bytes in a word and for words in a run.
BYTE_BASE, RUN_BASES = 0x9E3779B97F4A7C15, (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of ``base`` and of its inverse."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (base, inverse))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of places."""
    up, down = powers(base, 1 << max(10, int(len(values)).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(values * up[: len(values)]))
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words begin.

    Words are separated by ASCII white space.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, offsets = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    # White space at an end leaves an empty word there.
    filled = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        words, offsets = words.filter(pa.array(filled)), np.append(0, np.cumsum(filled))[offsets]
    return words, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """One 64-bit hash per word."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    whole = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and len(words) else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)
    return run_hashes(whole.astype(np.uint64) + np.uint64(1), bounds[:-1], bounds[1:], BYTE_BASE)


def slices(texts: pa.Array, size: int):
    """The texts in slices of about ``size`` bytes, at least one text each."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(lengths) - lengths) // size
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(texts))):
        yield texts.slice(int(a), int(b - a))
