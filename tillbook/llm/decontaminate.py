"""Benchmark passages in documents, found by spaced-seed hashing.

A mask picks some words of a window and ignores the others, so a window still
gives the same hash when an ignored word was replaced.  Hashes of benchmark
items and documents are joined, and around each hit the words themselves are
compared along the alignment it suggests.

A bitmap of fixed size that holds the benchmark's hashes goes to every task.
Document positions that miss it are dropped where they are read, so only the
surroundings of likely hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import binary_column, text_slices
from tillbook.llm.words import mix, powers, word_hashes
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

# Together they hit 8 to 12 words however the replaced ones, at most a fifth, lie.
MASKS = ("11011011", "11101011", "1101100011", "1110010111", "111111", "1110111", "110100111")
# For items of just as many words, which a document holds whole: from five words
# on, one may be replaced.
SHORT_MASKS = ("1", "11", "111", "1111", "01111", "10111", "11011", "11101", "11110", "001111", "110011", "111100",
               "0011111", "1100111", "1111001", "1111100")
SENTENCE_WORDS = 4   # an item of fewer words counts only as a line or sentence of its own
OVERLAP_WORDS = 12   # words in an overlap, at least; all words of a shorter item
OVERLAP_PERCENT = 80  # of them equal, at least
AROUND = 32          # words kept on either side of a hit
BITMAP_BITS = 27
_STEP = np.uint64(0xA24BAED4963EE407)

# Characters of scripts without spaces between words are words of their own; of
# the others beyond ASCII, only letters, marks and digits belong to words.
_APART = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
          r"|[^\x00-\x7F\p{L}\p{M}\p{N}]")
_SENTENCE_END = r"[。！？\n\r]|[.!?…]+[\"'”’)]*(?:\s|$)"
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.replace_substring_regex(pc.utf8_lower(texts), _APART, r" \1 "), _LETTERS)


def _edges(texts: pa.Array, n_words: int) -> np.ndarray:
    """Whether a sentence or line ends before each word, and after the last one."""
    sentences = pc.split_pattern_regex(texts.fill_null(""), _SENTENCE_END).flatten()
    out = np.zeros(n_words + 1, bool)
    out[_words(sentences)[1]] = True
    return out


def _seeds(words: np.ndarray, rows: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of each mask at every window within a row."""
    end = np.repeat(rows[1:], np.diff(rows))
    for mask in masks:
        picked = [k for k, c in enumerate(mask) if c == "1"]
        total = np.full(max(len(words) - len(mask) + 1, 0), int("1" + mask, 2), np.uint64)
        for k, step in zip(picked, powers(len(picked) + 1, _STEP)[1:]):
            total += words[k:k + len(total)] * step
        at = np.flatnonzero(np.arange(len(total)) + len(mask) <= end[:len(total)])
        yield at, mix(total[at])


def _index_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, rows = _words(part.column("text"))
            masks = MASKS + SHORT_MASKS
            for mask, (at, hashes) in zip(masks, _seeds(words, rows, masks)):
                row = np.searchsorted(rows, at, side="right") - 1
                if mask in SHORT_MASKS:
                    whole = np.diff(rows)[row] == len(mask)
                    at, hashes, row = at[whole], hashes[whole], row[whole]
                yield pa.RecordBatch.from_pydict({
                    "mask": pa.array([mask] * len(at), pa.string()), "seed": pa.array(hashes.view(np.int64)),
                    "item_id": part.column("item_id").take(pa.array(row)), "item_at": pa.array(at - rows[row])})


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, rows = _words(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("item_id"), binary_column(words, rows)], ["item_id", "item"])


def _bitmap(index: DataFrame) -> np.ndarray:
    """Bits of all seeds, at most ``2 ** BITMAP_BITS`` whatever the benchmark's size."""
    places = index.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("place"))
    words = (places.groupBy(F.shiftright("place", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 31))")).alias("bits")).toArrow())
    out = np.zeros(1 << (BITMAP_BITS - 5), np.uint32)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def _likely_hits(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray,
                 masks: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Stretches of documents around positions whose seed may be a benchmark's."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, rows = _words(part.column("text"))
            found = []
            edges = _edges(part.column("text"), len(words)) if any(len(m) < SENTENCE_WORDS for m in masks) else None
            for mask, (at, hashes) in zip(masks, _seeds(words, rows, masks)):
                if len(mask) < SENTENCE_WORDS:
                    alone = edges[at] & edges[at + len(mask)]
                    at, hashes = at[alone], hashes[alone]
                place = hashes >> np.uint64(64 - BITMAP_BITS)
                hit = (bitmap[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & 1 == 1
                found.append((at[hit], hashes[hit]))
            at, hashes = (np.concatenate(x) for x in zip(*found))
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            row = np.searchsorted(rows, at, side="right") - 1
            cuts = np.flatnonzero((np.diff(at) > 2 * AROUND) | (np.diff(row) > 0)) + 1
            cuts = np.concatenate([[0], cuts, [len(at)]])
            own = row[cuts[:-1]]
            begin = np.maximum(at[cuts[:-1]] - AROUND, rows[own])
            end = np.minimum(at[cuts[1:] - 1] + AROUND, rows[own + 1])
            offsets = pa.array(cuts, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(own)),
                "words": pa.array([words[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
                "seeds": pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))),
                "places": pa.ListArray.from_arrays(offsets, pa.array((at - np.repeat(begin, np.diff(cuts))).astype(np.int32)))})


def _longest(equal: np.ndarray, percent: int) -> int:
    """Length of the longest stretch of which ``percent`` % or more are equal."""
    level = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    lowest = np.minimum.accumulate(level)
    # the first place at or below each level
    first = np.searchsorted(-lowest, -level, side="left")
    return int((np.arange(len(level)) - first).max())


def _verified(batches: Iterator[pa.RecordBatch], least: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = []
        for text, item, whole in zip(*(batch.column(c).to_pylist() for c in ("words", "item", "item_words"))):
            text, item = np.frombuffer(text, np.uint64), np.frombuffer(item, np.uint64)
            n = min(len(text), len(item))
            length = _longest(text[:n] == item[:n], percent)
            lengths.append(length if length >= min(least, whole) else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"),
                                          pa.array(lengths, pa.int64())], ["doc_id", "item_id", "words"])


def _bytes(column: str, start: Column, size: Column) -> Column:
    return F.substring(column, (start + 1).cast("int"), size.cast("int"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = OVERLAP_WORDS,
               percent: int = OVERLAP_PERCENT) -> DataFrame:
    """``(doc_id, item_id, words)``: the longest overlap of each document with
    each benchmark item that it repeats.

    ``docs`` has ``(doc_id, text)``, ``benchmark`` ``(item_id, text)``.  An
    overlap has at least ``least`` words, or all of a shorter item's, and
    ``percent`` % of them are equal at equal places.  Case and punctuation do
    not count.  In scripts without spaces, such as Chinese or Thai, each
    character is a word.  An item of fewer than ``SENTENCE_WORDS`` words, such as
    "Yes", is repeated only by a line or sentence that holds nothing else.  Null and empty texts overlap with nothing.  Rows of one id count as one document.
    """
    index = write_version(benchmark.select("item_id", "text").mapInArrow(
        _index_items, "mask string, seed long, item_id long, item_at long"), "benchmark_seeds")
    items = write_version(benchmark.select("item_id", "text").mapInArrow(
        _item_words, "item_id long, item binary").distinct(), "benchmark_words")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(index))
    short = index.where(F.col("mask").isin(*SHORT_MASKS)).select("mask").distinct().collect()
    masks = MASKS + tuple(row["mask"] for row in short)
    near = docs.select("doc_id", "text").mapInArrow(
        lambda b: _likely_hits(b, bitmap.value, masks),
        "doc_id long, words binary, seeds array<long>, places array<int>")
    near = write_version(near.withColumn("near", F.xxhash64("doc_id", "words")), "benchmark_hits")
    hits = near.select("near", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "near", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    aligned = (hits.join(index.select("seed", "item_id", "item_at"), "seed")
               .select("near", "item_id", (F.col("place") - F.col("item_at")).alias("shift")).distinct())
    pairs = (aligned.join(near.select("near", "doc_id", "words").distinct(), "near")
             .join(items, "item_id"))
    # of both sides only what lies along the alignment
    word = F.lit(8)
    text_from, item_from = F.greatest("shift", F.lit(0)) * word, F.greatest(-F.col("shift"), F.lit(0)) * word
    size = F.octet_length("words") - text_from
    return (pairs.select("doc_id", "item_id", _bytes("words", text_from, size).alias("words"),
                         _bytes("item", item_from, size).alias("item"), (F.octet_length("item") / word).cast("int").alias("item_words"))
            .mapInArrow(lambda b: _verified(b, least, percent), "doc_id long, item_id long, words long")
            .where("words is not null").groupBy("doc_id", "item_id").agg(F.max("words").alias("words")))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark, with the items they repeat."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
