"""Merkle manifest of a dataset.

Every row is a leaf.  The leaves of a group form a tree in which three
neighbours make up a parent, and the roots of the groups form one more such
tree, whose root stands for the whole dataset.  A row is proven by its siblings
on the way to the root.

Trees are stored as aligned subtrees ("blocks") of ``BLOCK_HEIGHT`` levels.
Inside a block the nodes lie in van Emde Boas order: the tree is split at half
height, the upper part is stored first, then each lower part, and all of them
in the same way.  A path from leaf to root thus touches few memory pages
whatever their size, and a node's place follows from its level and number.
The roots of blocks are the leaves of the next tier of blocks, so a group of
any size is spread over tasks, and the number of tiers grows with the
logarithm of its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import key_runs
from tillbook.sinks.tables import write_version

FANOUT = 3
BLOCK_HEIGHT = 7   # levels of a block above its leaves
_ABOVE = "grp string, block long, path array<array<string>>, subroot string"
_INNER = ("cast(null as long) as id", "cast(null as binary) as copy", "substring(nodes, 1, 32) as digest")


@dataclass
class Manifest:
    """``tiers`` hold the blocks of the groups' trees, leaves first, ``groups``
    the groups' roots and ``top`` the blocks of the tree above them; ``root``
    stands for all rows and is null without any."""

    tiers: list[DataFrame]
    groups: DataFrame
    top: list[DataFrame]
    root: str | None
    height: int


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns' values, each led by its length in bytes; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Places of the nodes of a full tree, by depth from the root, in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    start = sum(map(len, upper))
    size = sum(map(len, lower))
    trees = np.arange(FANOUT ** len(upper))[:, None] * size + start
    return upper + tuple((trees + place).reshape(-1) for place in lower)


def _height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def _levels(nodes: bytes) -> int:
    """Levels of a block of that many nodes, leaves included."""
    return _height(len(nodes) // 32 * (FANOUT - 1) + 1)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _block(leaves: list[bytes], height: int) -> bytes:
    """The nodes above and with the leaves, each at its address."""
    place = addresses(height + 1)
    nodes = np.zeros((sum(map(len, place)), 32), np.uint8)
    level = [d.hex() for d in leaves]
    for depth in range(height, -1, -1):
        nodes[place[depth][:len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        level = [_hash("".join(level[i:i + FANOUT])) for i in range(0, len(level), FANOUT)]
    return nodes.tobytes()


def _steps(nodes: bytes, leaves: int) -> list[list[tuple[str, str]]]:
    """For each level of a block, leaves first, what stands left and right of
    each node among its siblings."""
    stored, place = np.frombuffer(nodes, np.uint8).reshape(-1, 32), addresses(_levels(nodes))
    steps = []
    for depth in range(len(place) - 1, 0, -1):
        text = stored[place[depth][:leaves]].tobytes().hex()
        run = 64 * FANOUT
        steps.append([(text[i // run * run:i], text[i + 64:i // run * run + run]) for i in range(0, len(text), 64)])
        leaves = -(-leaves // FANOUT)
    return steps


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for left, right in path:
        digest = _hash(left + digest + right)
    return digest


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Stored rows of ``grp`` numbered from 0 in the given order (``rank``), with the
    group's number of rows (``total``).  A large group is sorted by many tasks."""
    sort = ["grp", *order]
    stored = write_version(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                           .withColumn("at", F.monotonically_increasing_id()), "merkle_leaves")
    part = F.shiftright("at", 33).alias("part")
    group = Window.partitionBy("grp")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy("grp", part).agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .select("grp", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(group).alias("total")))
    return (stored.withColumn("part", part).join(starts, ["grp", "part"])
            .withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _blocks(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Tiers of blocks over rows of ``(grp, rank, total, digest, id, copy)``."""
    width = FANOUT ** height
    left = nodes.agg(F.max("total")).first()[0] or 1
    tiers: list[DataFrame] = []
    while not tiers or left > 1:
        dealt = (nodes.withColumn("block", F.floor(F.col("rank") / width))
                 .repartition("grp", "block").sortWithinPartitions("grp", "block", "rank"))
        tiers.append(write_version(dealt.mapInArrow(
            lambda b: _build(b, height), "grp string, block long, total long, nodes binary, rows array<struct<id:long,copy:binary>>"), "merkle_blocks"))
        nodes = tiers[-1].selectExpr("grp", "block as rank", f"ceil(total / {width}) as total", *_INNER)
        left = -(-left // width)
    return tiers


def _build(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, ["grp", "block"]):
        run = run.combine_chunks()
        total = run["total"][0].as_py()
        nodes = _block(run["digest"].to_pylist(), min(height, _height(total)))
        rows = pa.StructArray.from_arrays([run[c].combine_chunks() for c in ("id", "copy")], ["id", "copy"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([run["grp"][0].as_py()]), run["block"][:1].combine_chunks(), pa.array([total]),
             pa.array([nodes], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
            ["grp", "block", "total", "nodes", "rows"])


def build_manifest(leaves: DataFrame, height: int = BLOCK_HEIGHT) -> Manifest:
    """The manifest of rows ``(grp, id, digest, copy)``.

    Groups stand in the byte order of their names, null first, and leaves by
    ascending id, null first, those of one id by digest.  ``copy`` is the
    digest of the same row in a copy of the dataset, null if it is equal.
    Repeated rows are leaves of their own.
    """
    named = F.coalesce(F.concat(F.lit("="), "grp"), F.lit(""))
    turn = F.xxhash64(F.monotonically_increasing_id())
    stored = write_version(leaves.select(named.alias("grp"), "id", "digest", "copy", turn.alias("turn")), "row_digests")
    tiers = _blocks(_ranked(stored, ["id", "digest", "turn"]), height)
    subroots = tiers[-1].selectExpr("'' as grp", "grp as name", *_INNER)
    groups = write_version(_ranked(subroots, ["name"]), "merkle_groups")
    top = _blocks(groups, height)
    root = top[-1].select(F.lower(F.hex(F.substring("nodes", 1, 32)))).first()
    return Manifest(tiers, groups, top, root and root[0], height)


def _paths(block: dict) -> list[list]:
    """The siblings on the way to the root, for each leaf of a block."""
    steps = _steps(block["nodes"], block["n"])
    return [[*(step[i // FANOUT ** k] for k, step in enumerate(steps)), *block["path"]] for i in range(block["n"])]


def _below(tier: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``(grp, block, path, subroot)`` of the next lower tier's blocks, from
    the same of this tier's."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                n, first = block["n"], block["block"] * FANOUT ** height
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["grp"]] * n), pa.array(np.arange(first, first + n)),
                     pa.array(_paths(block), pa.list_(pa.list_(pa.string()))), pa.array([block["subroot"]] * n, pa.string())],
                    ["grp", "block", "path", "subroot"])

    return (tier.select("grp", "block", "nodes", F.size("rows").alias("n")).join(above, ["grp", "block"])
            .mapInArrow(walk, _ABOVE))


def prove_rows(manifest: Manifest) -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` of every row.

    ``proof_sha256`` digests the row's siblings from leaf to root.
    ``folded_root`` is what they and the row's copy lead to, and the copy is
    ``verified`` if that is the root.
    """
    spark, root = manifest.groups.sparkSession, manifest.root
    above = spark.createDataFrame([("", 0, [], None)], _ABOVE)
    for tier in reversed(manifest.top):
        above = _below(tier, above, manifest.height)
    above = above.withColumnRenamed("block", "rank").join(
        manifest.groups.select("rank", "name", F.lower(F.hex("digest")).alias("digest")), "rank").select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"))
    for tier in reversed(manifest.tiers[1:]):
        above = _below(tier, above, manifest.height)

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                block["n"] = len(block["rows"])
                place = addresses(_levels(block["nodes"]))[-1]
                leaves = [block["nodes"][32 * at:32 * at + 32].hex() for at in place[:block["n"]].tolist()]
                paths = _paths(block)
                folded = [fold(row["copy"].hex() if row["copy"] else leaf, path)
                          for row, leaf, path in zip(block["rows"], leaves, paths)]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([row["id"] for row in block["rows"]], pa.int64()), "leaf": leaves,
                    "subroot": [block["subroot"]] * block["n"], "root": [root] * block["n"],
                    "proof_sha256": [_hash("".join(s for step in path for s in step)) for path in paths],
                    "folded_root": folded, "verified": [f == root for f in folded]})

    return manifest.tiers[0].join(above, ["grp", "block"]).select("nodes", "rows", "path", "subroot").mapInArrow(
        prove, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def audit_copy(rows: DataFrame, id_col: str, group_col: str, columns: list[str],
               copies: dict[str, str], height: int = BLOCK_HEIGHT) -> DataFrame:
    """Prove a copy of the rows against the manifest of the originals.

    ``columns`` make up a row's digest, and ``copies`` names the columns that
    hold the copy's values of some of them.  Other columns are ignored.
    """
    original = row_digest([F.col(c) for c in columns])
    copied = row_digest([F.col(copies.get(c, c)) for c in columns])
    changed = F.lit(False)
    for column, copy in copies.items():
        changed |= ~F.col(column).eqNullSafe(F.col(copy))
    return prove_rows(build_manifest(rows.select(
        F.col(group_col).cast("string").alias("grp"), F.col(id_col).cast("long").alias("id"),
        original.alias("digest"), F.when(changed, copied).alias("copy")), height))
