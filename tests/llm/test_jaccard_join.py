"""The Jaccard join against all pairs of small tables."""

import os
import random
from itertools import combinations

import pytest

from quantrail.llm import jaccard_join as J
from quantrail.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, percent=90):
    sets = {}
    for i, text in rows:
        words = "".join(" " if c in "\t\n\v\f\r" else c for c in (text or "").translate(LOWER)).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    by_shingle, pairs = {}, set()
    for i, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for owners in by_shingle.values():
        pairs |= set(combinations(sorted(owners), 2)) if len(owners) < 400 else set()
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_small_and_large_sets_with_edits(spark):
    rng = random.Random(8)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "é É")]
    for size in [*range(3, 45), 60, 150, 151, 400]:
        words = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for edits in (0, 0, 0, 1, 1, 2, 3, 5, 9):
            mine = list(words)
            for _ in range(edits):
                at = rng.choice([0, len(mine) - 1, rng.randrange(len(mine))])
                mine[at : at + 1] = rng.choice([[], ["x"], [f"y{rng.randrange(9)}"], ["z", "z"]]) if len(mine) > 3 else ["x"]
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(mine)))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS id", "1 AS n")
    want = brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.group) for r in J.similar_groups(df).collect()} == want
    for largest in (0, J.LARGEST_SMALL):  # either way alone finds the same
        original, J.boundary = J.boundary, lambda *_: largest
        try:
            assert {r.doc_id: (r.n_shingles, r.group) for r in J.similar_groups(df).collect()} == want
        finally:
            J.boundary = original
    assert J.similar_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_documents(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = [(r.doc_id, r.text) for r in queries.read(spark, folder, "documents").select("doc_id", "text").collect()]
    got = queries.join_similar_shingle_sets(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
