"""The manifest of small made-up tables against a plain loop."""

import hashlib

import numpy as np

from quantrail.llm import merkle_manifest as M


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(level):
    while len(level) > 1:
        level = [h("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0]


def test_every_node_has_a_place_of_its_own_and_siblings_are_neighbours():
    for levels in (1, 2, 3, 4, 5):
        places = [M.address(levels, d, np.arange(16**d)) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(M.tree_size(levels)))
        assert places[0][0] == 0
    runs = M.address(4, 3, np.arange(16**3)).reshape(-1, 16)
    assert (np.diff(runs, axis=1) == 1).all()


def test_proofs_of_large_small_and_unnamed_groups(spark):
    sizes = {"big": 4113, "one": 1, "run": 16, None: 17, "": 2}
    rows = [(i, s, f"text {i}") for s, n in sizes.items() for i in range(n)]
    rows += [(None, "one", None), (5, "run", "text 5")]  # a null key and a repeated row
    df = spark.createDataFrame(rows, "doc_id long, source string, root string").withColumn("digest", M.row_digest("doc_id", "root"))
    got = M.manifest(df).withColumn("folded", M.fold(M.F.col("digest"), M.F.col("path"))).select("doc_id", "source", "digest", "subroot", "root", "folded").collect()
    assert len(got) == len(rows)
    leaves = {}
    for r in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        leaves.setdefault(r.source, []).append(r.digest)
    subroots = {s: root_of(x) for s, x in leaves.items()}
    root = root_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s or ""))])
    assert all((r.subroot, r.root, r.folded) == (subroots[r.source], root, root) for r in got)
    assert M.manifest(df.limit(0)).count() == 0
