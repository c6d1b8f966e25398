"""Token counts by greedy longest match, without building the tokens.

The vocabulary becomes a trie over bytes.  Each node knows where matching goes
on when no longer piece fits (its failure link) and how many finished pieces
are popped on the way, so one pass over a word's bytes gives its number of
pieces: each byte moves the automaton forward and each failure only adds a
count.  Equal words of a batch are counted once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quantrail.llm.byte_bpe import SPLIT_PATTERN, flat_words
from quantrail.llm.columns import text_or_empty


class LongestMatch:
    """A trie of pieces with failure links and popped-piece counts.

    Every single byte must be a piece, so that every word can be matched.
    """

    def __init__(self, pieces: list[bytes]):
        #: node -> {byte: node}; node 0 is the root.
        self.children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    is_piece.append(False)
                node = self.children[node][byte]
            is_piece[node] = node > 0
        if len(self.children[0]) < 256 or not all(is_piece[n] for n in self.children[0].values()):
            raise ValueError("the vocabulary must have every single byte as a piece")
        #: Where matching goes on after the longest piece of a node's string is
        #: popped, and how many pieces that pops; -1 at the root.
        self.failure = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    deeper.append(node)
                    if is_piece[node]:
                        self.failure[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.failure[parent], self.popped[parent]
                    while byte not in self.children[at]:
                        count += self.popped[at]
                        at = self.failure[at]
                    self.failure[node], self.popped[node] = self.children[at][byte], count
            level = deeper

    def count(self, word: bytes) -> int:
        """The number of pieces that greedy longest match cuts ``word`` into."""
        children, failure, popped = self.children, self.failure, self.popped
        node = total = 0
        for byte in word:
            while (following := children[node].get(byte)) is None:
                total += popped[node]
                node = failure[node]
            node = following
        while node:
            total += popped[node]
            node = failure[node]
        return total


@lru_cache(maxsize=4)
def automaton_of(ranks: bytes) -> LongestMatch:
    return LongestMatch([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line.strip()])


def count_tokens(text: str | Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The number of greedy longest-match pieces of each text, as a long.

    ``ranks`` is the content of a rank file; its tokens are the pieces and
    their ranks play no role.  Words are those of the encoder.  A null or
    empty text has 0.
    """

    @F.arrow_udf("long")
    def total(words: pa.Array) -> pa.Array:
        offsets, coded = flat_words(words)
        count = automaton_of(ranks).count
        each = np.array([count(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
        running = np.append(0, np.cumsum(each[coded.indices.to_numpy()])) if len(each) else np.zeros(1, np.int64)
        return pa.array(running[offsets[1:]] - running[offsets[:-1]])

    return total(F.regexp_extract_all(text_or_empty(text), F.lit(pattern), F.lit(0)))
