"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and strung together, and the string is
cut into blocks of equal word counts.  A schedule of slots says in which order
the mix reads blocks: slot ``i`` takes the ``i``-th van der Corput point, looks
up the source in whose share of the cumulative weights the point falls, and
reads that source's next block.  Any stretch of the schedule therefore holds
the sources close to their weights.

Everything is DataFrame expressions.  Running sums are taken in two steps
(within hash buckets, then over bucket totals), so a source that holds most
documents is spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)      # of the sources in order of their names, repeating
MIX_SHARE = 1.5          # words in the mix over words in all documents
MAX_REPEATS = 2          # a source's words over its size, at most
BLOCK_WORDS = 2048
BUCKETS = 1024           # of shuffled documents within a source
POINT_BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   share: float = MIX_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source_no, source, source_size, target)`` for rows of ``(source, size)``.

    Sources count from 1 by the code points of their names, null last.  They
    divide ``share`` times all words by weight; a source whose part exceeds
    ``repeats`` times its size gets just that, and the others divide the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * repeats)
               .withColumn("ratio", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source_no")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (sources.withColumn("all", F.sum("source_size").over(everything) * share)
             .withColumn("left", F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0)))
             .withColumn("level", F.col("left") / F.sum("weight").over(onward))
             .withColumn("full", F.col("ratio") <= F.col("level")))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return level.withColumn("common", common).select(
        "source_no", "source", "source_size",
        F.when(F.col("full"), F.col("most").cast("double"))
        .otherwise(F.col("weight") * F.col("common")).alias("target"))


def _placed(sizes: DataFrame, seed: int) -> DataFrame:
    """Where each document starts in its source's shuffled string of words."""
    keyed = (sizes.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
             .withColumn("bucket", F.pmod("key", F.lit(BUCKETS))))
    along = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("source_no", "bucket").agg(F.sum("size").alias("held"))
              .select("source_no", "bucket", F.coalesce(F.sum("held").over(along), F.lit(0)).alias("base")))
    inside = Window.partitionBy("source_no", "bucket").orderBy("key", "doc_id", "size")
    rows = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (keyed.withColumn("place", F.row_number().over(inside))
            .withColumn("upto", F.sum("size").over(rows))
            .join(starts, ["source_no", "bucket"])
            .withColumn("start", F.col("base") + F.col("upto") - F.col("size"))
            .drop("key", "upto", "base"))


def _reversed_bits(value: Column, bits: int) -> Column:
    """The lowest ``bits`` bits in reverse order: the van der Corput point
    of ``value``, scaled by ``2 ** bits``."""
    for width, mask in ((1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F),
                        (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF), (32, 0x00000000FFFFFFFF)):
        low = F.shiftleft(value.bitwiseAND(F.lit(mask)), width)
        value = F.shiftrightunsigned(value, width).bitwiseAND(F.lit(mask)).bitwiseOR(low)
    return F.shiftrightunsigned(value, 64 - bits)


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source_no, rank, block, words)``: in order of ``slot`` the mix
    reads the first ``words`` words of a block.  A source's blocks come in
    turn and start over after the last.  The last slot of a source is cut so
    that its words add up to the rounded target."""
    spark = targets.sparkSession
    size, goal = F.col("source_size"), F.round("target").cast("long")
    rest = F.pmod(goal, size)
    along = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    shares = (targets.where("source_size > 0")
              .withColumns({"blocks": F.ceil(size / block_words), "rest": rest,
                            "slots": F.floor(goal / size) * F.ceil(size / block_words) + F.ceil(rest / block_words)})
              .withColumn("base", F.coalesce(F.sum("slots").over(along), F.lit(0))))
    total = shares.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(total, 2))))
    width = max(1, -(-total // POINT_BUCKETS))
    points = (spark.range(1 << bits).withColumnRenamed("id", "slot")
              .withColumn("point", _reversed_bits(F.col("slot"), bits)).where(F.col("point") < total)
              .withColumn("bucket", F.floor(F.col("point") / width)))
    ranges = shares.where("slots > 0").withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("base") / width), F.floor((F.col("base") + F.col("slots") - 1) / width))))
    rank = F.col("point") - F.col("base")
    return (points.join(ranges, "bucket").where("point >= base and point < base + slots")
            .select("slot", "source_no", rank.alias("rank"), F.pmod(rank, F.col("blocks")).alias("block"),
                    F.when((rank == F.col("slots") - 1) & (F.col("rest") > 0),
                           F.pmod(F.col("rest") - 1, F.lit(block_words)) + 1)
                    .otherwise(block_words).cast("long").alias("words")))


def mix_documents(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs``.

    ``taken`` counts the words that the mix reads from the document, repeats
    included: at most twice its size.  Null and blank texts have size 0.  A
    null source is a source of its own.  Repeated rows are mixed one by one,
    and the result is the same on every run.  Other columns are ignored.
    """
    sizes = write_version(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix_sizes")
    targets = write_version(source_targets(sizes), "mix_targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target")
    placed = _placed(numbered, seed)
    last = F.greatest(F.col("start"), F.col("start") + F.col("size") - 1)
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor(last / block_words))))
    begin = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words,
                  F.coalesce("words", F.lit(0)))
    read = pieces.join(schedule(targets, block_words), ["source_no", "block"], "left")
    return (read.groupBy("source_no", "bucket", "place", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.greatest(end - begin, F.lit(0))), F.lit(0)).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_documents(read_table(spark, folder, "documents"))
