"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  In each group every 16 consecutive nodes have one parent, whose
digest covers theirs, until one node is left.  The groups' roots form one more tree
in the same way, whose root stands for the whole dataset.

A tree of any size is built in tiers.  A tier cuts its nodes into aligned blocks of
16**3 and hashes each block to its root; the roots are the nodes of the next tier.
A block is one row of a stored table and holds its subtree in van Emde Boas order:
the tree is split at half its height, the upper part comes first and the lower
parts follow, each laid out in the same way.  Address arithmetic finds any node, and
a node's children always lie side by side.  Proofs are read from the top tier down,
so a task only ever holds one block and the path above it, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantrail.operators.indexing import dense_index
from quantrail.session import materialize

#: Children of a node, and levels of children in a block.
FANOUT, HEIGHT = 16, 3
BLOCK = FANOUT**HEIGHT

PATH_TYPE = "array<struct<left:string,right:string>>"
PATH_ARROW = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def row_digest(*columns: str) -> Column:
    """The SHA-256 of a row's values in hex.

    Each value is written as its length in bytes, a colon and its text, a null one
    as ``-``, so that no two different rows give the same text.
    """
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def tree_size(levels: int) -> int:
    """Nodes of a full tree of that many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of nodes ``index`` of a level, ``depth`` steps below the root."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    width = FANOUT ** (depth - upper)
    below = address(levels - upper, depth - upper, index % width)
    return tree_size(upper) + index // width * tree_size(levels - upper) + below


def level_sizes(leaves: int, height: int) -> list[int]:
    """Nodes on each level of a block, from the leaves up."""
    return [-(-leaves // FANOUT**k) for k in range(height + 1)]


def subtree(leaves: list[str], height: int) -> bytes:
    """The digests of a block's tree in van Emde Boas order; absent nodes are zero."""
    tree = np.zeros((tree_size(height + 1), 32), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        if depth < height:
            runs = ("".join(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT))
            level = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
        tree[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
    return tree.tobytes()


def paths(tree: bytes, leaves: int, height: int) -> pa.Array:
    """For each leaf of a block: the digests left and right of its path, level by level."""
    nodes = np.frombuffer(tree, np.uint8).reshape(-1, 32)
    left, right, picks, start = [], [], [], 0
    for k, size in enumerate(level_sizes(leaves, height)[:-1]):
        text = nodes[address(height + 1, height - k, np.arange(size))].tobytes().hex()
        for i in range(size):
            run = i - i % FANOUT
            left.append(text[64 * run : 64 * i])
            right.append(text[64 * (i + 1) : 64 * min(run + FANOUT, size)])
        picks.append(start + np.arange(leaves) // FANOUT**k)
        start += size
    flat = np.stack(picks, axis=1).ravel() if picks else np.zeros(0, np.int64)
    siblings = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * height, pa.int32()), siblings.take(pa.array(flat)))


@dataclass(frozen=True)
class Tree:
    """The stored tiers of the trees of all groups, lowest first."""

    tiers: list[DataFrame]

    def roots(self) -> DataFrame:
        """``group, root`` of every group."""
        found = [t.where("nodes <= {}".format(BLOCK)).select("group", "root") for t in self.tiers]
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more)
        return every


def build(rows: DataFrame, order: list[str]) -> Tree:
    """The trees of ``rows``, which hold ``group, digest, row`` and the ``order`` columns.

    ``group`` must not be null.  ``row`` is any struct to find again beside the
    proof.  Rows that are equal in ``order`` must be equal in all.
    """
    numbered = dense_index(rows, ["group"], order)
    sizes = numbered.groupBy("group").agg(F.count(F.lit(1)).alias("nodes"))
    nodes = numbered.join(sizes, "group").select("group", "nodes", (F.col("idx") - 1).alias("place"), "digest", "row")

    @F.arrow_udf("binary")
    def tree_of(leaves: pa.Array, heights: pa.Array) -> pa.Array:
        return pa.array((subtree(x.as_py(), h.as_py()) for x, h in zip(leaves, heights)), pa.binary())

    tiers = []
    while True:
        # As many levels as the group still needs, at most those of a full block.
        height = F.when(F.col("nodes") == 1, 0)
        for levels in range(1, HEIGHT):
            height = height.when(F.col("nodes") <= FANOUT**levels, levels)
        blocks = nodes.groupBy("group", "nodes", F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves")
        )
        blocks = blocks.withColumn("height", height.otherwise(HEIGHT)).withColumn("tree", tree_of(F.col("leaves.digest"), F.col("height")))
        tiers.append(materialize(blocks.withColumn("root", F.lower(F.hex(F.substring("tree", 1, 32)))), "manifest"))
        upper = tiers[-1].where(f"nodes > {BLOCK}")
        if upper.isEmpty():
            return Tree(tiers)
        row = F.lit(None).cast("struct<none:int>").alias("row")
        nodes = upper.select("group", F.expr(f"(nodes + {BLOCK - 1}) div {BLOCK}").alias("nodes"), F.col("block").alias("place"), F.col("root").alias("digest"), row)


def proofs(tree: Tree, above: DataFrame | None = None) -> DataFrame:
    """``group, place, digest, row, path, root`` of every leaf.

    ``path`` holds the digests left and right of the leaf's path on each level.
    ``above`` continues the paths of the groups' roots: ``group, path, root``.
    """
    down = None
    for tier in reversed(tree.tiers):
        done = tier.where(f"nodes <= {BLOCK}")
        if above is None:
            ends = done.withColumns({"above": F.array().cast(PATH_TYPE), "top": F.col("root")})
        else:
            ends = done.join(above.select("group", F.col("path").alias("above"), F.col("root").alias("top")), "group")
        if down is not None:
            upper = down.select("group", F.col("place").alias("block"), F.col("path").alias("above"), F.col("root").alias("top"))
            ends = ends.unionByName(tier.where(f"nodes > {BLOCK}").join(upper, ["group", "block"]))
        down = leaf_paths(ends)
    return down


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """One row per leaf of ``blocks`` with its path to the ``top``."""
    row_type = blocks.schema["leaves"].dataType.elementType["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name: batch.column(name)[i]
                leaves = get("leaves").values
                n = len(leaves)
                same = pa.array(np.zeros(n, np.int64))
                yield pa.RecordBatch.from_pydict({
                    "group": batch.column("group").slice(i, 1).take(same), "place": leaves.field("place"),
                    "digest": leaves.field("digest"), "row": leaves.field("row"),
                    "own": paths(get("tree").as_py(), n, get("height").as_py()).cast(PATH_ARROW),
                    "above": batch.column("above").slice(i, 1).take(same), "root": batch.column("top").slice(i, 1).take(same),
                })

    columns = blocks.select("group", "leaves", "tree", "height", "above", "top")
    found = columns.mapInArrow(run, f"group string, place long, digest string, row {row_type}, own {PATH_TYPE}, above {PATH_TYPE}, root string")
    return found.select("group", "place", "digest", "row", F.concat("own", "above").alias("path"), "root")


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and left to right."""
    siblings = F.transform(path, lambda side: F.concat(side["left"], side["right"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def manifest(rows: DataFrame, group: str = "source", key: str = "doc_id", digest: str = "digest") -> DataFrame:
    """``rows`` with the proof of each: ``subroot, root`` and ``path``.

    ``digest`` holds each row's own digest (see ``row_digest``).  In a group, rows
    ascend by ``key``, null first; groups ascend by name, a null one first.  Equal
    rows are leaves of their own, side by side.  An empty table has no rows and no
    root.  Columns named like the new ones are replaced.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    carried = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    leaves = rows.select(named.alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*carried).alias("row"))
    # Digests are computed once, before rows are sampled and dealt out in order.
    trees = build(materialize(leaves, "leaves"), ["key", "digest", "row"])
    subroots = materialize(trees.roots(), "subroots")
    top = build(subroots.select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("root").alias("digest"), F.struct("group", "root").alias("row")), ["key"])
    above = proofs(top).select("row.group", "path", "root", F.col("row.root").alias("subroot"))
    found = proofs(trees, above).join(above.select("group", "subroot"), "group")
    return found.select("row.*", "subroot", "root", "path")
