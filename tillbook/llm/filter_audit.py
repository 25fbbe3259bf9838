"""How five text filters interact, over a sparse document-term matrix.

Filters (a document fails if ...):

- A: it has fewer than 50 words,
- B: fewer than 65 % of its words are distinct,
- C: more than 5 % of its characters are capital letters A to Z,
- D: it holds one of ``#$%&*|``,
- E: a document of a smaller id has the same text.

The words of all documents form one dictionary of numbers.  The matrix of word
counts is held in compressed sparse rows, one shard for some megabytes of text.  A row's sum is the document's number of words, and its
nonzero entries are the distinct ones.  Each document then has a mask of the
filters it fails, and since only the numbers of documents by mask matter, every
order of the filters is worked out from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import text_slices, utf8_bytes
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
SHARD_BYTES = 4 << 20  # text in one shard of the matrix; a longer text is a shard of its own
BUCKETS = 4096          # of the dictionary, each numbered by one task

_TERM_BITS = 36         # of a word's number, beside its place in a shard's own dictionary

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# characters counted beside the words, by the bytes that begin or are one
_CHARACTERS = {"n_chars": [*range(0x80), *range(0xC0, 0x100)], "n_capitals": range(65, 91), "n_symbols": SYMBOLS}
_NUMBERS = ", ".join(f"{c} binary" for c in ("starts", "counts", *_CHARACTERS))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts and the row offsets into them."""
    data, rows = utf8_bytes(texts)
    space = _SPACE[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = space[1:] != space[:-1]
    cut[rows] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.string(), len(cuts) - 1,
                                   [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    word = ~space[cuts[:-1]]
    return pieces.filter(pa.array(word)), np.concatenate([[0], np.cumsum(word)])[np.searchsorted(cuts, rows)]


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers with their lowest bytes first, then the next ones, which compresses well."""
    return np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(values: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(values.as_py(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1)


def _characters(texts: pa.Array) -> dict[str, list[bytes]]:
    data, rows = utf8_bytes(texts)
    out = {}
    for name, kind in _CHARACTERS.items():
        member = np.zeros(256, bool)
        member[list(kind)] = True
        upto = np.concatenate([[0], np.cumsum(member[data], dtype=np.int32)])
        out[name] = [_packed(np.diff(upto[rows]))]
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the matrix whose columns are numbered within the shard."""
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in text_slices(batch, "text", SHARD_BYTES):
            words, rows = _words(part.column("text"))
            coded = words.dictionary_encode()
            width = max(len(coded.dictionary), 1)
            cells = np.repeat(np.arange(part.num_rows) * width, np.diff(rows)) + coded.indices.to_numpy()
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int64()),
                "docs": pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc")),
                "starts": [_packed(np.searchsorted(cells, np.arange(part.num_rows + 1) * width))],
                "counts": [_packed(counts)], **_characters(part.column("text")), "columns": [_packed(cells % width)],
                "words": pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()),
                                                  coded.dictionary)})
            shard += 1


def term_matrix(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` and its dictionary ``(word, term)``.

    A row of the matrix is a shard: ``docs`` holds the other columns of its
    documents, ``starts``, ``counts`` and ``columns`` its compressed sparse
    rows, ``columns`` as the dictionary's numbers.  Words are runs of
    characters other than white space, in their own case.  Null texts have
    none, and repeated rows stay.
    """
    doc = F.struct(*[c for c in docs.columns if c != text_col])
    rows = docs.select(doc.alias("doc"), F.col(text_col).alias("text"))
    of_docs = rows.schema["doc"].dataType.simpleString()
    local = write_version(rows.mapInArrow(
        _count_words, f"shard long, docs array<{of_docs}>, {_NUMBERS}, columns binary, words array<string>"), "term_counts")
    # a word's number is its rank within a bucket of words, counted in steps of the number of buckets
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("word"))
    used = (local.select("shard", F.posexplode("words").alias("at", "word")).withColumn("bucket", bucket)
            .withColumn("term", F.col("bucket") + BUCKETS * (rank - 1).cast("long")))
    dictionary = used.select("word", "term").distinct()
    by_place = F.sort_array(F.collect_list(F.shiftleft(F.col("at").cast("long"), _TERM_BITS).bitwiseOR(F.col("term"))))
    terms = used.groupBy("shard").agg(by_place.alias("terms"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch.slice(i, 1)
                terms = part.column("terms").flatten().to_numpy() & ((1 << _TERM_BITS) - 1)
                columns = terms[_unpacked(part.column("columns")[0])]
                yield part.drop_columns(["terms", "columns"]).append_column(
                    "columns", pa.ListArray.from_arrays(pa.array([0, len(columns)], pa.int32()), columns))

    matrix = local.drop("words").join(terms, "shard", "left").mapInArrow(
        encode, f"shard long, docs array<{of_docs}>, {_NUMBERS}, columns array<long>")
    return matrix, dictionary


def text_totals(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with ``n_words`` and ``n_distinct``, the sums
    and numbers of nonzero entries of its rows, and their counted characters."""
    names = ["n_words", "n_distinct", *_CHARACTERS]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch.slice(i, 1)
                starts, counts, *characters = (_unpacked(part.column(c)[0]) for c in ("starts", "counts", *_CHARACTERS))
                upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                totals = [np.diff(upto[starts]), np.diff(starts), *characters]
                yield pa.RecordBatch.from_arrays(
                    [part.column("docs").flatten(), *[pa.array(t.astype(np.int64)) for t in totals]], ["doc", *names])

    of_docs = matrix.schema["docs"].dataType.elementType.simpleString()
    return matrix.mapInArrow(total, f"doc {of_docs}, " + ", ".join(f"{c} long" for c in names)).select("doc.*", *names)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` of each row of ``(doc_id, source, text)``, with
    bit 0 of the mask set if it fails filter A, and so on.

    Null texts count as empty.  Of rows that repeat an id and a text none has
    a smaller id; a row without an id never fails filter E.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    totals = write_version(text_totals(term_matrix(rows)[0]), "text_totals")
    # joined by text and id, so that many copies of a text do not meet in one task
    first = totals.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    fails = [F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_chars"), F.col("n_symbols") > 0,
             F.col("first").isNull() & F.col("doc_id").isNotNull()]
    return totals.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", sum(f.cast("int") * (1 << k) for k, f in enumerate(fails)).alias("mask"))


def filter_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failed`` holds ``(doc_id, part, mask)`` and ``labels`` holds ``(doc_id,
    quality, toxic)``; of repeated labels the larger counts.
    """
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    held = failed.join(labels, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # a filter's work depends on the set of filters before it, not on their order
    orders: dict[tuple[int, int], list[str]] = {}
    for order in map("".join, permutations(FILTERS)):
        for at, name in enumerate(order):
            earlier = sum(1 << FILTERS.index(x) for x in order[:at])
            orders.setdefault((1 << FILTERS.index(name), earlier), []).append(order)
    steps = F.array(*[F.struct(F.lit(own).alias("own"), F.lit(earlier).alias("earlier")) for own, earlier in orders])
    fails = F.col("mask").bitwiseAND(F.col("own")) > 0
    before = F.col("mask").bitwiseAND(F.col("earlier")) > 0

    def total(column: str, rows) -> F.Column:
        return F.sum(F.when(rows, F.col(column)).otherwise(0))

    work = (held.select("*", F.explode(steps).alias("step")).select("*", "step.*").groupBy("part", "own", "earlier").agg(
        total("n", ~fails & ~before).alias("kept"), total("n", fails & ~before).alias("removed"),
        total("n", fails & before).alias("redundant"), total("n", F.col("mask") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~before).alias("good_lost"), total("toxic", fails & ~before).alias("toxic_lost")))
    place = F.bit_count("earlier")
    times = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(FILTERS) - 1 - k)) for k in range(len(FILTERS))]), place + 1)
    work = work.withColumn("shapley", F.sum(F.col("removed") * times).over(Window.partitionBy("part", "own")))
    named = F.create_map(*[x for (own, earlier), names in orders.items()
                           for x in (F.lit(own * 32 + earlier), F.array(*map(F.lit, names)))])
    return work.select("part", F.explode(named[F.col("own") * 32 + F.col("earlier")]).alias("filter_order"),
                       (place + 1).cast("int").alias("step"), "kept", "removed", "redundant", "unique_fails",
                       "good_lost", "toxic_lost", "shapley")


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of the filters over all documents, per source."""
    return filter_orders(failed_filters(read_table(spark, folder, "documents")), read_table(spark, folder, "labels"))
