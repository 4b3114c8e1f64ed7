"""A tamper-evident manifest of a dataset: a hash tree over its rows, kept as a persistent tree.

Each row is a leaf. The leaves of a group (say, a language) form a tree in key order, and the
groups' roots form a tree above them, so one root stands for the whole dataset. Every two
neighbours become the hash of both; a last one without a neighbour is hashed alone.

A tree is cut into aligned blocks of ``2**BLOCK_BITS`` neighbours. A block folds in one task, and
its root is a node of the next tier, a table that many times smaller. A changed row makes a new
version of the tree, which copies only the changed leaf's ancestors and shares every other node
with the original: the block supplies those beside the path inside it, and all versions
of a block go on along one path above it. No version builds the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.operators.ranking import sort_rank
from sendwise.session import ensure_checkpoint_dir

BLOCK_BITS = 12
PATH = "array<struct<digest: binary, left: boolean>>"
PATH_TYPE = pa.list_(pa.struct([("digest", pa.binary()), ("left", pa.bool_())]))
MADE = ("position", "subroot", "root", "path")


def field_text(value: Column) -> Column:
    """A field as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields' texts in the given order, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*map(field_text, fields)), 256))


def hash_nodes(*nodes: bytes) -> bytes:
    """The parent of neighbouring nodes: the hash of their digests in lower-case hex."""
    return hashlib.sha256("".join(n.hex() for n in nodes).encode()).digest()


def fold(nodes: list[bytes], height: int) -> list[list[bytes]]:
    """All levels of a block, from its nodes to its root ``height`` levels above."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([hash_nodes(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def path_in_block(levels: list[list[bytes]], at: int) -> list[dict]:
    """What stands beside the way from node ``at`` to the block's root; an empty digest where nothing does."""
    path = []
    for level in levels[:-1]:
        path.append({"digest": level[at ^ 1] if at ^ 1 < len(level) else b"", "left": bool(at & 1)})
        at >>= 1
    return path


def copy_path(leaf: bytes, path: Sequence[dict]) -> list[bytes]:
    """The ancestors of ``leaf`` over the shared nodes beside its path, lowest first; the last one is the root."""
    copies = []
    for beside in path:
        nodes = (beside["digest"], leaf) if beside["left"] else (leaf, beside["digest"]) if beside["digest"] else (leaf,)
        leaf = hash_nodes(*nodes)
        copies.append(leaf)
    return copies


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", BLOCK_BITS))


def _grouped(nodes: DataFrame) -> DataFrame:
    """Add how many levels a node's block folds: the topmost block of a tree has fewer."""
    return nodes.withColumn("fold", F.least("height", F.lit(BLOCK_BITS)))


def _next_tier(nodes: DataFrame) -> DataFrame:
    """The root of each block as a node of the tier above."""

    def to_root(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        root = fold(block.sort_by("position")["digest"].to_pylist(), first["fold"])[-1][0]
        made = [[first["tree"]], [first["block"]], [root], [first["height"] - first["fold"]]]
        return pa.table([pa.array(v, t) for v, t in zip(made, (pa.string(), pa.int64(), pa.binary(), pa.int32()), strict=True)], ["tree", "position", "digest", "height"])

    slim = _grouped(nodes.select("tree", "block", "position", "digest", "height"))
    return _with_block(slim.groupBy("tree", "block").applyInArrow(to_root, "tree string, position long, digest binary, height int"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, position, digest and more) with their trees' height, then the tiers above, up to one node a tree."""
    last = F.col("last")
    trees = nodes.groupBy("tree").agg(F.max("position").alias("last"))
    trees = trees.select("tree", "last", F.when(last > 0, F.length(F.bin(last))).otherwise(0).cast("int").alias("height")).checkpoint()
    tallest = trees.agg(F.max("height")).first()[0] or 0
    # One row a block, so that a tree that holds most leaves is joined in as many places.
    blocks = trees.select("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(last, BLOCK_BITS))).alias("block"), "height")
    tiers = [_with_block(nodes).join(blocks, ["tree", "block"])]
    for _ in range(max(1, -(-tallest // BLOCK_BITS))):
        tiers.append(_next_tier(tiers[-1]).checkpoint())
    return tiers


def _extend(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give the nodes of a block the roots of its own root and its path, with their way up to it."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, top = block.sort_by("position"), above.to_pylist()[0]
        levels = fold(block["digest"].to_pylist(), block["fold"][0].as_py())
        paths = [path_in_block(levels, at) + top["path"] for at in range(len(block))]
        out = block.select(names)
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([top[name]] * len(block), pa.binary()))
        return out.append_column("path", pa.array(paths, PATH_TYPE))

    return extend


def _descend(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Pass ``roots`` (tree, position 0, subroot, root, path) down; the lowest tier with these columns and its own."""
    for nodes in reversed(tiers[:-1]):
        kept = [f for f in nodes.schema if f.name not in ("height", "block")]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
        above = roots.select("tree", F.col("position").alias("block"), "subroot", "root", "path")
        grouped = _grouped(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        roots = grouped.applyInArrow(_extend([f.name for f in kept]), f"{schema}, subroot binary, root binary, path {PATH}")
    return roots


def build_manifest(rows: DataFrame, group: str, key: str, digest: str = "leaf") -> DataFrame:
    """Each row of ``rows`` with its place in the manifest and its proof.

    ``digest`` names a column of 32 bytes, made by ``row_digest``. Rows of a group stand in the order
    of ``key``, then of digest, null first; repeated rows are leaves of their own. Groups stand in the
    order of their UTF-8 bytes, null first. Adds position (from 0, in the group), subroot (of the
    group), root (of everything) and path: the digests beside the way from the leaf to the root,
    lowest first, each with whether it stands on the left. Input columns of these names are left
    out. An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in MADE]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*kept).alias("row")).checkpoint()
    placed = sort_rank(leaves, ["key", "digest"], "position", by=["tree"]).withColumn("position", F.col("position") - 1).drop("key")
    tiers = _tiers(placed)

    subroots = sort_rank(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"], "position")
    upper = _tiers(subroots.withColumn("position", F.col("position") - 1))
    top = upper[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    first = F.lit(0).cast("long").alias("position")
    groups = _descend(upper, top).select(F.col("of").alias("tree"), first, F.col("digest").alias("subroot"), "root", "path")
    return _descend(tiers, groups).select("row.*", *MADE)


def copy_versions(manifest: DataFrame, changed: str) -> DataFrame:
    """Add ``copies``: the nodes of the version in which a row's leaf is ``changed``, from its parent up to the new root.

    Everything else in that version is shared with the manifest. A lone leaf is its own root and has
    no copies. A row whose ``changed`` is null has none either (null).
    """
    columns = [c for c in manifest.columns if c != "copies"]

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, paths = batch.column(changed).to_pylist(), batch.column("path").to_pylist()
            made = [None if leaf is None else copy_path(leaf, path) for leaf, path in zip(leaves, paths, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.list_(pa.binary()))], [*columns, "copies"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.select(columns).schema)
    return manifest.select(columns).mapInArrow(copy, f"{kinds}, copies array<binary>")
