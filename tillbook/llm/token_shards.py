"""Token ids of documents as binary shards in training order.

Documents are cut into sequences of a fixed number of tokens.  A keyed Feistel
permutation, with cycle-walking to stay within its range, sends every
sequence to a place of its own on one long track.  Equal stretches of the
track are the shards; the sequences' order along it gives their global slots.
So a reader that goes through the shards from the first byte to the last sees
the corpus in a random order that depends only on the key, and can resume at
any slot, since all records are equally long.

Each row has a number of its own, a hash of its id, its text and its count
among equal rows.  Places are therefore known before any text is tokenized, do
not depend on how the rows are dealt over tasks, and keep copies apart.
"""

from __future__ import annotations

import array
import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import binary_column, key_runs, text_slices
from tillbook.llm.storage import file_system, whole_file
from tillbook.llm.words import mix
from tillbook.session import run_folder
from tillbook.sinks.tables import write_table
from tillbook.sources.tables import read_table

SEQUENCE_TOKENS = 256
SHARD_BYTES = 16 << 20
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COPIES = 1000   # of one row that a task writes in a row, at most
END_OF_TEXT = 50256   # ends every document and fills its last sequence
# How texts are split before byte pairs are merged, as the vocabulary expects.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(path: str):
    import tiktoken

    store, at = file_system(path)
    with store.open_input_stream(at) as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read().splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size - 1``."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
            left, right = right, left ^ (mix(right ^ salt) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out


def _sequences(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, parts: int, shards: int,
               key: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(vocabulary)
    numbers = (1 << 62) // parts
    size = numbers * parts
    for batch in batches:
        for part in text_slices(batch, "text"):
            tokens, counts = array.array("H"), []
            for text in part.column("text").to_pylist():
                made = encoding.encode_ordinary(text or "")
                made.append(END_OF_TEXT)
                counts.append(len(made))
                made.extend([END_OF_TEXT] * (-len(made) % length))
                tokens.extend(made)
            held = -(-np.array(counts) // length)
            row = np.repeat(np.arange(len(held)), held)
            number = np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held)
            own = part.column("number").to_numpy()[row] % numbers
            place = permuted(own * parts + number, size, key)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(row)), "part": pa.array(number, pa.int32()),
                "n_tokens": pa.array(np.minimum(np.array(counts)[row] - number * length, length), pa.int32()),
                "place": pa.array(place.astype(np.int64)),
                "shard": pa.array(np.minimum(place.astype(float) * (shards / size), shards - 1).astype(np.int32)),
                "tokens": binary_column(np.frombuffer(tokens, np.uint16), np.arange(len(row) + 1) * length)})


def _numbered(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` with a ``number`` for each; none stands more than ``most`` times.
    Equal rows are counted as one and written out again, many of them
    by several tasks."""
    if most <= 1:
        return rows.select("doc_id", "text", F.xxhash64("doc_id", "text", F.lit(0).cast("long")).alias("number"))
    rows = rows.groupBy("doc_id", "text").agg(F.count("*").alias("copies")).withColumn("first", F.lit(0).cast("long"))
    if most > COPIES:
        runs = F.explode(F.sequence(F.col("first"), F.col("copies") - 1, F.lit(COPIES).cast("long")))
        many = rows.where(F.col("copies") > COPIES).withColumn("first", runs).repartition("doc_id", "text", "first")
        rows = rows.where(F.col("copies") <= COPIES).union(many)
    last = F.least(F.col("copies"), F.col("first") + COPIES) - 1
    rows = rows.select("doc_id", "text", F.explode(F.sequence("first", last)).alias("copy"))
    return rows.select("doc_id", "text", F.xxhash64("doc_id", "text", "copy").alias("number"))


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def write_shards(docs: DataFrame, folder: str, vocabulary: str, length: int = SEQUENCE_TOKENS,
                 shard_bytes: int = SHARD_BYTES, key: int = 0) -> DataFrame:
    """Write ``(doc_id, text)`` as shards of little-endian 16-bit token ids and
    return their index: ``(slot, doc_id, part, n_tokens, shard, record)``.

    ``part`` counts the sequences of a document from 0, ``n_tokens`` leaves out
    the filling, ``record`` is the place in the shard.  Slots are dense from 0.
    Null and empty texts give one sequence with the end-of-text token alone.
    Repeated rows and rows with a null id keep their sequences, each at places of its own.
    The index is written to ``folder`` too.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    equal = rows.groupBy("doc_id", F.xxhash64("text").alias("hash")).agg(
        F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("longest"),
        F.sum(F.octet_length("text")).alias("total"))
    most, longest, total, n = equal.agg(F.max("copies"), F.max("longest"), F.sum("total"), F.sum("copies")).first()
    parts = ((longest or 0) + 1) // length + 1   # a token has a byte at least
    # about two bytes of text to a token of two bytes
    shards = max(1, -(-((total or 0) + (n or 0) * length) // shard_bytes))
    made = _numbered(rows, most or 0).mapInArrow(
        lambda b: _sequences(b, vocabulary, length, parts, shards, key),
        "doc_id long, part int, n_tokens int, place long, shard int, tokens binary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, ["shard"]):
            with whole_file(shard_path(folder, run["shard"][0].as_py())) as out:
                for tokens in run["tokens"].chunks:
                    out.write(b"".join(tokens.to_pylist()))
            run = run.drop_columns(["tokens", "place"]).append_column("record", pa.array(np.arange(len(run)), pa.int32()))
            yield from run.combine_chunks().to_batches()

    index = write_table(
        made.repartition(shards, "shard").sortWithinPartitions("shard", "place", "doc_id", "part", "tokens")
        .mapInArrow(write, "doc_id long, part int, n_tokens int, shard int, record int"), f"{folder}/records")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = index.groupBy("shard").agg(F.count("*").alias("held")).select(
        "shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    write_table(first.coalesce(1), f"{folder}/shards")
    return index.join(first, "shard").select(
        (F.col("first") + F.col("record")).alias("slot"), "doc_id", "part", "n_tokens", "shard", "record")


def read_sequences(spark: SparkSession, folder: str, start: int = 0,
                   length: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``start`` on, read one after the
    other from the shards."""
    shards = spark.read.parquet(f"{folder}/shards").orderBy("first").collect()
    for k, (shard, first) in enumerate(shards):
        if k + 1 < len(shards) and shards[k + 1]["first"] <= start:
            continue
        store, at = file_system(shard_path(folder, shard))
        with store.open_input_file(at) as file:
            file.seek(max(start - first, 0) * length * 2)
            while data := file.read(length * 2):
                yield np.frombuffer(data, "<u2")


def token_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and list where each sequence lies.
    The vocabulary file is looked for in the folder named by ``TOKENIZER_DIR``."""
    return write_shards(read_table(spark, folder, "documents"), run_folder(spark, "token_shards"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
