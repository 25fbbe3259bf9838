"""One very large CSV file, read by many tasks.

Spark cuts a text file into blocks at line ends, but a line end inside a
quoted field does not end a record.  Whether a block begins inside quotes
depends on all quotes before it, so the quotes of each block are counted first,
and their running sum gives every block its state.  The blocks then put their
lines together to records at the same time.  Only what a block holds of records
that reach over its ends is joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.mutations import align_by_name

# What a task hands on: a whole record, the end of one from earlier blocks, a
# block that lies within one record, or the beginning of one.
_WHOLE, _END, _WITHIN, _BEGIN = range(4)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` for each record of one CSV file, blank lines included, with
    ``block``, the place of the block in which it begins (-1 for the header).
    Quotes are ``"``, doubled inside quoted fields, and lines end with a line feed."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_block_start").alias("block")).withColumn("quotes", quotes))
    counted = sorted(map(tuple, lines.groupBy("block").agg((F.sum("quotes") % 2).cast("int")).collect()))
    before = np.cumsum([0, *[odd for _, odd in counted]]) % 2
    quoted = {block: bool(state) for (block, _), state in zip(counted, before)}
    pieces = lines.mapInArrow(lambda b: _join_lines(b, quoted), "block long, kind int, record string").withColumn(
        "whole", F.col("kind") == _WHOLE)
    order = Window.orderBy("block", "kind")
    cut = pieces.where(~F.col("whole")).withColumn("number", F.count_if(F.col("kind") == _BEGIN).over(order))
    parts = F.array_sort(F.collect_list(F.struct("block", "kind", "record")))
    joined = cut.groupBy("number").agg(parts.alias("parts")).select(
        F.col("parts")[0]["block"].alias("block"), F.array_join("parts.record", "\n").alias("record"))
    return pieces.where("whole").select("block", "record").unionByName(joined)


def _join_lines(batches: Iterator[pa.RecordBatch], quoted: dict[int, bool]) -> Iterator[pa.RecordBatch]:
    """Records of the blocks of a task.  ``quoted`` says which begin inside quotes."""
    block, inside, held, kind, first = None, False, [], _WHOLE, False

    def rest() -> pa.RecordBatch:
        left = [] if not held else [(block, _WITHIN if kind == _END else _BEGIN, "\n".join(held))]
        return _pieces(left)

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if blocks[begin] != block:
                yield rest()
                block, held = int(blocks[begin]), []
                first = block == 0
                inside = quoted[block]
                kind = _END if inside else _WHOLE
            part = batch.slice(begin, end - begin)
            state = (np.cumsum(part.column("quotes").to_numpy()) + inside) % 2
            inside = bool(state[-1])
            out = []
            for line, still in zip(part.column("value").to_pylist(), state.tolist()):
                held.append(line)
                if not still:
                    out.append((-1 if first else block, kind, held[0] if len(held) == 1 else "\n".join(held)))
                    held, kind, first = [], _WHOLE, False
            yield _pieces(out)
    yield rest()


def _pieces(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string()))], ["block", "kind", "record"])


def read_large_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The records of one CSV file as rows of ``schema``, matched by the names
    in its header.  Texts stay as written, and an empty field is null, quoted
    or not.  Columns the file lacks are null; one that the schema lacks, or a
    value that doesn't fit its type, is an error."""
    records = csv_records(spark, path)
    options = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    header = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    if header is None:
        return spark.createDataFrame([], schema)
    names = spark.range(1).select(F.from_csv(F.lit(header[0]), ", ".join(
        f"c{i} string" for i in range(header[0].count(",") + 1)), options).alias("r")).select("r.*").first()
    names = [n for n in names if n is not None]
    fields = ", ".join(f"`{n}` string" for n in names)
    rows = records.where("record <> '' and block >= 0").select(
        F.from_csv("record", fields, options).alias("r")).select("r.*")
    return align_by_name(rows.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names]), schema)
