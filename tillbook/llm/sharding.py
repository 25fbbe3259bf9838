"""Shards of nearly equal size from sampled splitters.

Rows are ordered by a key and cut into many key ranges whose boundaries are the
quantiles of a sample in which a row stands as often as its size demands.  The
exact sizes of the ranges are counted.  A range that turns out overfull, such
as one key that many rows share, is dealt out into pieces.  Neighbouring pieces
make up a shard, and a few pieces move from the fullest shards to the emptiest.

The driver sees one number per sampled key and per piece.  Both counts are set
by the number of shards and by ``PIECE_ROWS``, about 20 numbers for every
250,000 rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

SHARDS = 24
PIECES_PER_SHARD = 64
PIECE_ROWS = 250_000     # rows from which on more ranges are made
DRAWS_PER_PIECE = 16     # sampled keys for each range
WHOLE_SHARE = 0.5        # of a shard: a key with more than this is dealt out
TOLERANCE = 0.002        # of a shard: differences below this are left


@dataclass
class ShardPlan:
    splitters: np.ndarray  # a range starts at each
    first: np.ndarray      # first piece of each range
    pieces: np.ndarray     # number of pieces of each range
    shard: np.ndarray      # of each piece
    offset: np.ndarray     # rows of the shard that stand before each piece

    def piece_of(self, key: np.ndarray, turn: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.splitters, key, side="right")
        return self.first[at] + turn % self.pieces[at]


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place within
    the shard; columns of these names are replaced.

    Shards hold nearly equal sums of ``size``, up to the size of single rows.
    Rows of one ``key`` (a 64-bit number) share a shard unless they fill half
    of one.  A null key counts as 0, a null or negative size as 0.  Repeated
    rows each get a place.  The rows are stored once, so that later steps and
    repeated tasks see the same ones.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    stored = write_version(rows.select(
        F.struct(*columns).alias("row"), F.coalesce(key, F.lit(0)).cast("long").alias("key"),
        F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long").alias("size"),
        (F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(2 ** 62 - 1)).alias("turn")), "sized_rows")
    plan = plan_shards(stored, shards)
    sent = rows.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = sent.value.piece_of(batch.column("key").to_numpy(), batch.column("turn").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(piece), pa.array(sent.value.shard[piece]), pa.array(sent.value.offset[piece])],
                [*batch.schema.names, "piece", "shard", "offset"])

    schema = stored.withColumns({c: F.lit(0).cast(t) for c, t in
                                 (("piece", "long"), ("shard", "int"), ("offset", "long"))}).schema
    inside = Window.partitionBy("piece").orderBy("key", "turn")
    return (stored.mapInArrow(place, schema)
            .withColumn("slot", F.col("offset") + F.row_number().over(inside) - 1)
            .select("row.*", "shard", "slot"))


def plan_shards(sized: DataFrame, shards: int) -> ShardPlan:
    """Plan for stored rows of ``(key, size, turn)``."""
    n, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * PIECES_PER_SHARD, n // PIECE_ROWS)
    splitters = _splitters(sized, total, ranges)
    held = _measured(sized, ShardPlan(splitters, np.arange(len(splitters) + 1), np.ones(len(splitters) + 1, np.int64),
                                      None, None))
    # shares of a shard by size and by rows; whichever is larger decides how a range is dealt
    share = shards * np.maximum(held[:, 0] / max(n, 1), held[:, 1] / max(total, 1))
    pieces = np.where(share > WHOLE_SHARE, np.ceil(share * PIECES_PER_SHARD / 8), 1)
    pieces = np.maximum(pieces, np.ceil(held[:, 0] / (4 * PIECE_ROWS))).astype(np.int64)
    plan = ShardPlan(splitters, np.cumsum(pieces) - pieces, pieces, None, None)
    held = _measured(sized, plan) if pieces.max() > 1 else held
    plan.shard = _balanced(held[:, 1], shards)
    order = np.argsort(plan.shard, kind="stable")
    before = np.cumsum(held[order, 0]) - held[order, 0]
    starts = before[np.searchsorted(plan.shard[order], np.arange(shards)).clip(max=len(order) - 1)]
    plan.offset = np.empty(len(order), np.int64)
    plan.offset[order] = before - starts[plan.shard[order]]
    return plan


def _splitters(sized: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of a sample of keys.  A row is drawn once for each
    ``total / (ranges * DRAWS_PER_PIECE)`` of its size, and by chance for the rest."""
    chance = F.col("turn") / F.lit(float(2 ** 62))
    draws = F.floor(F.col("size") * F.lit(ranges * DRAWS_PER_PIECE / max(total, 1)) + chance)
    sample = sized.select("key", draws.alias("draws")).where("draws > 0").groupBy("key").agg(
        F.sum("draws").alias("draws")).toArrow()
    if not sample.num_rows:
        return np.zeros(0, np.int64)
    keys, draws = (sample.column(c).to_numpy() for c in ("key", "draws"))
    order = np.argsort(keys)
    upto = np.cumsum(draws[order])
    return np.unique(keys[order][np.searchsorted(upto, np.arange(1, ranges) * upto[-1] / ranges)])


def _measured(sized: DataFrame, plan: ShardPlan) -> np.ndarray:
    """Rows and summed size of each piece."""
    sent = sized.sparkSession.sparkContext.broadcast(plan)
    count = int(plan.pieces.sum())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sizes = np.zeros(count, np.int64), np.zeros(count, np.int64)
        for batch in batches:
            piece = sent.value.piece_of(batch.column("key").to_numpy(), batch.column("turn").to_numpy())
            np.add.at(rows, piece, 1)
            np.add.at(sizes, piece, batch.column("size").to_numpy())
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"piece": some, "n": rows[some], "size": sizes[some]})

    found = (sized.select("key", "size", "turn").mapInArrow(measure, "piece long, n long, size long")
             .groupBy("piece").agg(F.sum("n").alias("n"), F.sum("size").alias("size")).toArrow())
    held = np.zeros((count, 2), np.int64)
    held[found.column("piece").to_numpy()] = np.stack([found.column(c).to_numpy() for c in ("n", "size")], 1)
    return held


def _balanced(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each piece: neighbours together, then single pieces of the
    fullest shard moved to the emptiest, or exchanged for smaller ones of it,
    while that evens them out."""
    middle = np.cumsum(sizes) - sizes / 2
    shard = np.minimum(middle * shards // max(sizes.sum(), 1), shards - 1).astype(np.int32)
    load = np.bincount(shard, sizes, shards)
    for _ in range(len(sizes)):
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        mine, other = np.flatnonzero(shard == full), np.flatnonzero(shard == empty)
        other = np.concatenate([[-1], other[np.argsort(sizes[other])]])
        back = np.concatenate([[0], sizes[other[1:]]])   # nothing, or a piece of the emptiest
        near = np.searchsorted(back, sizes[mine] - gap / 2).clip(max=len(back) - 1)
        moved = sizes[mine] - back[near]
        best = np.abs(moved - gap / 2).argmin()
        if gap <= TOLERANCE * sizes.sum() / shards or not 0 < moved[best] < gap:
            break
        shard[mine[best]] = empty
        if near[best]:
            shard[other[near[best]]] = full
        load[full] -= moved[best]
        load[empty] += moved[best]
    return shard


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shards of nearly equal bytes (UTF-8
    text and 8 more).  Copies of a text share a shard while they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return assign_shards(docs, F.col("text_key"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
