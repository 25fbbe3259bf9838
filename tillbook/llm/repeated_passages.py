"""Removal of passages that stand earlier in the corpus, byte for byte.

What counts is whether the next ``length`` bytes after a place also stand at an
earlier place.  Suffixes are therefore sorted by a hash of those bytes only.

Documents arrive in batches.  Each batch gets its sorted suffixes, which are
scanned against the sorted levels of an index family (``Levels``); what is new
becomes a level of its own, and levels of like size are merged, so each suffix
is moved a logarithmic number of times.

A passage's anchor is the smallest hash of any ``ANCHOR`` bytes within.  Equal
passages have equal anchors, so anchors are counted first, and only passages
whose anchor stands in several places are looked at.

The family is used twice.  Tasks that read documents keep the latest levels
only, and pass a passage on when it is new to them, so one that stands in many
documents reaches the second step once per task or so.  There, tasks hold all
passages with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import SLICE_BYTES, binary_column, text_slices, utf8_bytes
from tillbook.llm.words import mix, powers
from tillbook.sources.tables import read_table

LENGTH = 100
ANCHOR = 32
RECENT = 1 << 23     # suffixes that a reading task remembers
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Levels:
    """Sorted arrays of hashes, each at least twice as long as the next."""

    def __init__(self, most: int | None = None):
        self.levels: list[np.ndarray] = []
        self.most = most

    def repeats(self, hashes: np.ndarray) -> np.ndarray:
        """Which of a batch's hashes came before, in it or in earlier ones.
        The batch becomes part of the index."""
        out = np.ones(len(hashes), bool)
        if not len(hashes):
            return out
        order = np.argsort(hashes)
        ranked = hashes[order]
        cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        ranked, first = ranked[cuts], np.minimum.reduceat(order, cuts)
        new = np.ones(len(ranked), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, ranked), len(level) - 1)
            new &= level[at] != ranked
        out[first[new]] = False
        self._add(ranked[new])
        return out

    def _add(self, level: np.ndarray) -> None:
        if not len(level):
            return
        while self.levels and len(self.levels[-1]) < 2 * len(level):
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
            if self.most and len(level) > self.most:
                self.levels = []
                return
        self.levels.append(level)


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data), np.uint64(_BASE)), out=total[1:])
    back = powers(len(data) - length + 1, np.uint64(pow(_BASE, -1, 1 << 64)))
    return mix((total[length:] - total[:-length]) * back)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` values in a row."""
    out, held = values, 1
    while held < width:
        step = min(held, width - held)
        out = pick(out[:-step], out[step:])
        held += step
    return out


def _inside(ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places from which ``length`` bytes lie within one row, and their rows."""
    held = np.maximum(np.diff(ends) - length + 1, 0)
    row = np.repeat(np.arange(len(held)), held)
    return np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held) + ends[:-1][row], row


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each stretch in which all columns stay equal."""
    change = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    cuts = np.flatnonzero(change) + 1
    none = np.zeros(0, np.int64)
    if not len(columns[0]):
        return none, none
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(columns[0])]]) - 1


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all passages, with their documents.  ``key`` brings those
    together that have to be counted.  Anchors that a slice holds several times
    are ``sure``; for them one row without a document is counted."""
    width = length - ANCHOR + 1
    for batch in batches:
        for part in text_slices(batch, "text", 4 * SLICE_BYTES):
            data, ends = utf8_bytes(part.column("text"))
            at, _ = _inside(ends, length)
            if not len(at):
                continue
            hashes = _rolling(data, ANCHOR)
            best = np.zeros(len(hashes) + width - 1, np.uint64)
            best[at + width - 1] = _sliding(np.minimum, hashes, width)[at]
            places = np.flatnonzero(_sliding(np.maximum, best, width) == hashes)
            row = np.searchsorted(ends, places, side="right") - 1
            values, back, held = np.unique(hashes[places], return_inverse=True, return_counts=True)
            sure, notice = held[back] > 1, values[held > 1]
            # of a document's equal anchors one is enough
            twice = np.zeros(len(places), bool)
            order = np.lexsort((row, back))
            twice[order[1:]] = (back[order[1:]] == back[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
            row, sure, value = row[~twice], sure[~twice], hashes[places[~twice]]
            key = np.where(sure, mix(value + places[~twice].astype(np.uint64)), value)
            none = pa.nulls(len(notice), pa.int64())
            own = part.select(["id", "version"]).take(pa.array(row))
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(np.concatenate([key, notice]).view(np.int64)),
                "sure": pa.concat_arrays([pa.array(value.view(np.int64), mask=~sure), none]),
                "id": pa.concat_arrays([own.column("id"), none]),
                "version": pa.concat_arrays([own.column("version"), none])})


def _passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a document: those that repeat earlier text of this task
    (without bytes), and the others, cut where the anchor changes."""
    seen = Levels(RECENT)
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, ends = utf8_bytes(part.column("text"))
            at, row = _inside(ends, length)
            if not len(at):
                continue
            anchor = _sliding(np.minimum, _rolling(data, ANCHOR), length - ANCHOR + 1)[at]
            first, last = _runs(row, anchor)
            several = np.repeat(np.isin(anchor[first], pc.list_flatten(part.column("anchors")).to_numpy().view(np.uint64)),
                                last - first + 1)
            at, row, anchor = at[several], row[several], anchor[several]
            if not len(at):
                continue
            old = seen.repeats(_rolling(data, length)[at])
            anchor[old] = 0
            first, last = _runs(row, old, anchor, at - np.arange(len(at)))
            begin, end, known = at[first], at[last] + length, old[first]
            sizes = np.where(known, 0, end - begin)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            place = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)
            own = row[first]
            # known stretches need no partner, so they go anywhere
            key = np.where(known, mix(begin.astype(np.uint64)), anchor[first])
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(own)), "version": part.column("version").take(pa.array(own)),
                "key": pa.array(key.view(np.int64)), "begin": pa.array(begin - ends[own]),
                "end": pa.array(end - ends[own]), "known": pa.array(known),
                "bytes": binary_column(data[place], offsets)})


def _repeated(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(id, version, begin, end)`` of all repeated stretches."""
    seen = Levels()
    columns = ["id", "version", "begin", "end"]
    for part in _gathered(batches):
        known = part.column("known")
        yield part.filter(known).select(columns)
        part = part.filter(pc.invert(known))
        if not part.num_rows:
            continue
        raw = part.column("bytes").cast(pa.large_binary())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(raw).to_numpy())])
        data = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
        at, row = _inside(ends, length)
        old = seen.repeats(_rolling(data, length)[at])
        first, last = _runs(row, old)
        first, last = first[old[first]], last[old[first]]
        own = row[first]
        begin = part.column("begin").to_numpy()[own] + at[first] - ends[own]
        yield pa.RecordBatch.from_arrays(
            [part.column("id").take(pa.array(own)), part.column("version").take(pa.array(own)),
             pa.array(begin), pa.array(begin + at[last] - at[first] + length)], columns)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Larger batches of the same rows in the same order."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= 4 * SLICE_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _same_document(docs: DataFrame, found: DataFrame) -> Column:
    return docs["id"].eqNullSafe(found["of"]) & (docs["version"] == found["in"])


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(id, version, spans)`` of documents ``(id, version, text)`` that repeat
    earlier text: an array of ``(begin, end)`` in bytes, which may overlap.

    Documents are in order of ``id`` and ``version``, which name one row.
    """
    anchors = docs.mapInArrow(lambda b: _anchors(b, length), "key long, sure long, id long, version long")
    several = (anchors.withColumn("held", F.count("*").over(Window.partitionBy("key")))
               .where("version is not null and (sure is not null or held > 1)")
               .groupBy(F.col("id").alias("of"), F.col("version").alias("in"))
               .agg(F.collect_list(F.coalesce("sure", "key")).alias("anchors")))
    ordered = (docs.join(several, _same_document(docs, several)).select("id", "version", "text", "anchors")
               .sortWithinPartitions("id", "version"))
    passages = ordered.mapInArrow(
        lambda b: _passages(b, length),
        "id long, version long, key long, begin long, end long, known boolean, bytes binary")
    return (passages.repartition("key").sortWithinPartitions("id", "version", "begin")
            .mapInArrow(lambda b: _repeated(b, length), "id long, version long, begin long, end long")
            .groupBy("id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            text = (text.as_py() or "").encode()
            kept, at, removed, n = [], 0, 0, 0
            last = -1
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                n += begin > last
                if begin > at:
                    kept.append(text[at:begin])
                removed += max(end - max(begin, at), 0)
                at, last = max(at, end), max(last, end)
            kept.append(text[at:])
            texts.append(b"".join(kept))
            counts.append((len(text), removed, n))
        n_bytes, n_removed, n_spans = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array(texts, pa.binary())], names)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    earlier: in a document of a smaller id, or before in the same one.  ``kept``
    holds the other bytes; a cut may fall inside a character.  Null texts count
    as empty.  Rows of equal id and text are one document and get equal results;
    other texts under one id are documents of their own, in a fixed order.  A
    null id comes first.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))
    once = rows
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        once = rows.dropDuplicates(["id", "version"])
    spans = repeated_passages(once, length).select(F.col("id").alias("of"), F.col("version").alias("in"), "spans")
    joined = rows.join(spans, _same_document(rows, spans), "left")
    names = [id_col, "n_bytes", "n_removed", "n_spans", "kept"]
    return joined.select("id", "text", "spans").mapInArrow(
        lambda b: _cut(b, names), f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
