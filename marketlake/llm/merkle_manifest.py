"""A manifest of a table: one digest for the whole, and a short proof for every row.

The rows of each group (a source, say) are the leaves of a tree in which every 16 consecutive
nodes are hashed into one until a single node is left; the groups' roots are the leaves of one
more tree of this kind. A changed, missing or added row changes the root, and a row is checked
against the root with no more than its siblings on the way up.

Trees are stored as blocks: aligned subtrees of ``HEIGHT`` levels. Within a block the nodes lie
in van Emde Boas order: the levels are halved, the upper half comes first and then each subtree
of the lower half, every one laid out in the same way. The 16 siblings of a node are therefore
always neighbours in memory, and nodes near each other in the tree are near each other in the
block, whatever the size of a cache line or page. The roots of the blocks are the leaves of the
next round of blocks, so that no task sees more than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ordering import dense_ids
from marketlake.session import stored

FANOUT = 16
HEIGHT = 3
#: Leaves of a full block.
SPAN = FANOUT ** HEIGHT

_BLOCK = "tree string, size long, block long, leaves int, nodes binary, root string"
_BLOCK_KEYS = ["tree", "block"]


def digest(*columns: Column | str) -> Column:
    """The SHA-256 of a row: of each value ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [F.col(c) if isinstance(c, str) else c for c in columns]
    texts = [c.cast("string") for c in texts]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in texts]), 256)


def height_of(leaves: int) -> int:
    """Levels between the leaves of a tree and its root."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def room(height: int) -> int:
    """Nodes of a full subtree of ``height`` levels, without its root."""
    return (FANOUT ** (height + 1) - FANOUT) // (FANOUT - 1)


def address(height: int, depth: int, i):
    """Where node ``i`` (a number or an array of them) of level ``depth`` lies in a subtree; level 1 is below the root."""
    if height == 1:
        return i
    upper = height // 2
    if depth <= upper:
        return address(upper, depth, i)
    width = FANOUT ** (depth - upper)
    return room(upper) + i // width * room(height - upper) + address(height - upper, depth - upper, i % width)


class Subtree:
    """The nodes of one block; ``widths`` are the nodes of each level, from below the root to the leaves."""

    def __init__(self, height: int, leaves: int, nodes: bytes | None = None):
        self.height = height
        self.widths = [-(-leaves // FANOUT ** (height - depth)) for depth in range(1, height + 1)]
        held = max((int(address(height, depth, n - 1)) + 1 for depth, n in enumerate(self.widths, 1)), default=0)
        self.nodes = np.zeros((held, 32), np.uint8) if nodes is None else np.frombuffer(nodes, np.uint8).reshape(-1, 32)

    def run(self, depth: int, first: int) -> str:
        """The hex digests of the siblings from node ``first`` on."""
        at = address(self.height, depth, first)
        return self.nodes[at:at + min(FANOUT, self.widths[depth - 1] - first)].tobytes().hex()

    def fill(self, digests: list[str]) -> str:
        """Store the leaves and all that follows from them; returns the root."""
        for depth in range(self.height, 0, -1):
            self.nodes[address(self.height, depth, np.arange(len(digests)))] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
            digests = [_hash(self.run(depth, first)) for first in range(0, len(digests), FANOUT)]
        return digests[0]

    def siblings(self, leaves: list[int]) -> Iterator[list[str]]:
        """For each leaf the digests left and right of it and of its ancestors, level by level upwards."""
        runs: dict[tuple[int, int], str] = {}
        for i in leaves:
            path = []
            for depth in range(self.height, 0, -1):
                i, at = divmod(i, FANOUT)
                if (depth, i) not in runs:
                    runs[depth, i] = self.run(depth, i * FANOUT)
                run = runs[depth, i]
                path += [run[:64 * at], run[64 * (at + 1):]]
            yield path


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = _hash(left + leaf + right)
    return leaf


def _built(nodes: DataFrame) -> list[DataFrame]:
    """The rounds of blocks over nodes (tree, size, position, digest); size counts the nodes of the tree."""
    def block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        tree = Subtree(min(HEIGHT, height_of(size)), len(table))
        root = tree.fill(table["digest"].to_pylist())
        return pa.table([[key[0].as_py()], [size], [key[1].as_py()], pa.array([len(table)], pa.int32()), [tree.nodes.tobytes()], [root]],
                        names=["tree", "size", "block", "leaves", "nodes", "root"])

    rounds = []
    while True:
        cut = nodes.withColumn("block", F.expr(f"position DIV {SPAN}"))
        rounds.append(stored(cut.groupBy(*_BLOCK_KEYS).applyInArrow(block, _BLOCK), "manifest_blocks"))
        above = rounds[-1].filter(F.col("size") > SPAN)
        if above.isEmpty():
            return rounds
        nodes = above.select("tree", F.expr(f"(size + {SPAN - 1}) DIV {SPAN}").alias("size"), F.col("block").alias("position"), F.col("root").alias("digest"))


def _tops(rounds: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, root."""
    tops = [r.filter(F.col("size") <= SPAN).select("tree", "root") for r in rounds]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _climbed(nodes: DataFrame, blocks: DataFrame, made: Callable[[dict, list[str]], dict], schema: str) -> DataFrame:
    """What ``made`` returns for each of ``nodes`` (tree, position, ...) and its path to the root.

    ``blocks`` holds the blocks over the nodes with the path from each block's root upwards.
    """
    def climb(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, block = left.to_pylist(), right.to_pylist()
        if not rows:
            return pa.table({name: [] for name in out_types}, pa.schema(out_types.items()))
        block = block[0]
        tree = Subtree(min(HEIGHT, height_of(block["size"])), block["leaves"], block["nodes"])
        paths = tree.siblings([r["position"] % SPAN for r in rows])
        return pa.Table.from_pylist([made(r, path + block["path"]) for r, path in zip(rows, paths)], pa.schema(out_types.items()))

    arrow = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}
    out_types = {name: arrow[kind] for name, kind in (field.split() for field in schema.split(", "))}
    cut = nodes.withColumn("block", F.expr(f"position DIV {SPAN}"))
    return cut.groupBy(*_BLOCK_KEYS).cogroup(blocks.groupBy(*_BLOCK_KEYS)).applyInArrow(climb, schema)


def _with_paths(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks with the path from each one's root upwards; ``tops`` has that of every tree's root."""
    blocks = None
    for held in reversed(rounds):
        paths = held.filter(F.col("size") <= SPAN).select(*_BLOCK_KEYS).join(tops, "tree")
        if blocks is not None:
            below = held.filter(F.col("size") > SPAN).select("tree", F.col("block").alias("position"))
            paths = paths.unionByName(_climbed(below, blocks, lambda r, path: {"tree": r["tree"], "block": r["position"], "path": path},
                                               "tree string, block long, path array<string>"))
        blocks = held.join(paths, _BLOCK_KEYS)
    return blocks


def manifest(rows: DataFrame, group: str, key: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Each row's leaf, its group's root, the root of all rows, its proof, and what a claimed leaf leads to.

    The leaves of a group are in order of ``key`` (null first; ties by digest), the groups in
    order of their names, null first. ``claimed`` is the digest to check, of a copy of the row
    from elsewhere perhaps; by default the row's own. Returns ``key``, leaf, subroot, root,
    proof_sha256 (the digest of all siblings on the way up), folded_root (from the claimed leaf
    and those siblings) and verified (folded_root equals root). Equal rows are leaves of their
    own. An empty table gives no rows.
    """
    # A name of its own for the null group, which sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"))
    if claimed is not None:
        leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), claimed.alias("claimed"))
    leaves = dense_ids(leaves, ["tree", "key", "leaf"], "n", start=0)
    trees = stored(leaves.groupBy("tree").agg(F.min("n").alias("first"), F.count("*").alias("size")), "manifest_trees")
    leaves = leaves.join(trees, "tree").withColumn("position", F.col("n") - F.col("first"))

    rounds = _built(leaves.select("tree", "size", "position", F.col("leaf").alias("digest")))
    subroots = dense_ids(_tops(rounds), ["tree"], "position", start=0)
    of_all = subroots.select(F.lit("").alias("tree"), F.lit(trees.count()).alias("size"), "position", F.col("root").alias("digest"))
    upper = _built(of_all)
    top = _tops(upper).first()
    root = top.root if top else None

    above = _with_paths(upper, upper[0].select("tree").distinct().withColumn("path", F.array().cast("array<string>")))
    named = subroots.select(F.lit("").alias("tree"), "position", F.col("tree").alias("name"), "root")
    tops = _climbed(named, above, lambda r, path: {"tree": r["name"], "subroot": r["root"], "path": path}, "tree string, subroot string, path array<string>")
    tops = stored(tops, "manifest_tops")

    def checked(row: dict, path: list[str]) -> dict:
        return {"key": row["key"], "leaf": row["leaf"], "tree": row["tree"], "proof_sha256": _hash("".join(path)), "folded_root": folded(row["claimed"], path)}

    if claimed is None:
        leaves = leaves.withColumn("claimed", F.col("leaf"))
    kind = leaves.schema["key"].dataType.simpleString().replace("bigint", "long")
    blocks = _with_paths(rounds, tops.select("tree", "path"))
    out = _climbed(leaves.select("tree", "position", "key", "leaf", "claimed"), blocks, checked,
                   f"key {kind}, leaf string, tree string, proof_sha256 string, folded_root string")
    return out.join(tops.select("tree", "subroot"), "tree").select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))


def document_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents by source, checked against a copy in which some texts lost their capitals.

    The copy stands for one that was damaged on its way: where 5 divides the CRC-32 of the
    decimal doc_id, A-Z are lower-cased, and the document fails unless it had none of them.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    leaf = digest(*fields, "text")
    claimed = F.when(damaged, digest(*fields, F.translate("text", capitals, capitals.lower()))).otherwise(leaf)
    return manifest(docs, "source", "doc_id", leaf, claimed)
