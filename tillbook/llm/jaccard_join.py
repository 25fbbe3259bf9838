"""Similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  The join never lists the pairs of a group of copies: it returns
each document's component.

1. Documents of equal sets fall into one class; only classes are compared.
2. A linked pair shares a shingle among the first few of both sets, in one
   global order that puts shingles of many documents last.  Classes that share
   such a shingle form a block.
3. In each block an R-tree over group counts (``count_tree``) rules out pairs
   whose overlap cannot suffice.  What is left connects candidate clusters.
   Longer sets have more groups, so that the bound holds for them as well, and
   meet only sets of a similar size.
4. Within each cluster the R-tree picks pairs again and the shingle sets
   themselves decide.  Large blocks and clusters are cut into chunks, and
   every pair of chunks is a task of its own, so no link is lost and no task
   takes a whole hot group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import binary_column, key_runs, text_slices
from tillbook.llm.components import connected_components
from tillbook.llm.count_tree import link_overlapping
from tillbook.llm.words import mix, shingle_hashes, word_hashes
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

GROUP_BITS = 7              # 128 groups for short sets
GROUP_SHINGLES = 8          # shingles in a group of longer sets, at most
SHINGLE_WORDS = 5
FREQUENT_SHARE = 1 / 2000   # of the documents that hold a shingle, from which on it sorts last
BLOCK_CLASSES = 4096        # classes in one chunk of a block
CLUSTER_SHINGLES = 2_000_000  # shingles in one chunk of a cluster


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       size: int = SHINGLE_WORDS, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)`` for each row of ``docs``.

    A set holds the distinct runs of ``size`` words, or the whole sequence of
    a shorter text.  Rows link at ``percent`` % similarity or more;
    ``component_id`` is the smallest id reachable by links.  Null, empty and
    blank texts have empty sets and link with nothing.  Repeated rows stay,
    each with its own row; a null id never names a component of others.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, size))
    features = write_version(texts.mapInArrow(
        lambda b: _features(b, size, percent, frequent.value),
        "id long, n int, class long, levels array<int>, counts binary, first array<long>"), "shingle_sets")
    classes = features.where("n > 0").groupBy("class").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.first("levels").alias("levels"))
    clusters = connected_components(_candidates(features, percent))
    links = _verified(texts, clusters, classes, size, percent)
    components = connected_components(links)
    named = (classes.join(components.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    return (features.select("id", "n", "class").join(named, "class", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def frequent_shingles(texts: DataFrame, size: int, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Sorted hashes of the shingles that many documents hold.

    Each task counts its documents' shingles and passes on those above half
    the share, so the list is bounded by the documents' mean length over the
    share, whatever their number.  It only sets the order in which shingles
    are tried: a shingle missed or listed wrongly costs time, not results.
    """
    least = max(8, int(texts.count() * share))
    found = (texts.select("text").mapInArrow(lambda b: _local_frequent(b, size, share / 2), "shingle long, held long")
             .groupBy("shingle").agg(F.sum("held").alias("held"))
             .where(F.col("held") >= least).select("shingle").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64)) if found.num_rows else np.zeros(0, np.uint64)


def _row_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    hashes, rows = shingle_hashes(*word_hashes(batch.column("text")), size)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        yield np.unique(hashes[a:b])


def _local_frequent(batches: Iterator[pa.RecordBatch], size: int, share: float) -> Iterator[pa.RecordBatch]:
    """Lossy counting: after each slice, shingles that stay below the share
    of the rows so far are dropped."""
    keys, held, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = np.sort(np.concatenate([*_row_sets(part, size), keys[:0]]))
            rows += part.num_rows
            new, counts = _counted(sets, np.ones(len(sets), np.int64))
            several = counts > 1
            keys, held = _counted(np.concatenate([keys, new[several]]),
                                  np.concatenate([held, counts[several]]))
            stay = held >= share * rows
            keys, held = keys[stay], held[stay]
    yield pa.RecordBatch.from_pydict({"shingle": keys.view(np.int64), "held": held})


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[cuts], np.add.reduceat(weights, cuts)


def _class_of(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    value = mix(mix(shingles).sum(keepdims=True) ^ np.uint64(len(shingles)))
    return int(value.view(np.int64)[0])


def _levels(n: int, percent: int) -> list[int]:
    """The level of a set, which is the binary logarithm of its number of
    groups, and the next lower one if a set there can be similar enough."""
    level = max(GROUP_BITS, (-(-n // GROUP_SHINGLES) - 1).bit_length())
    smaller = level > GROUP_BITS and percent * n <= 100 * (GROUP_SHINGLES << (level - 1))
    return [level, level - 1] if smaller else [level]


def _group_counts(shingles: np.ndarray, level: int) -> bytes:
    """Counts of the shingles by their leading bits."""
    counts = np.bincount((shingles >> np.uint64(64 - level)).astype(np.int64), minlength=1 << level)
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.uint32).tobytes()


def _points(rows: list[bytes], guest: np.ndarray, level: int) -> np.ndarray:
    """Group counts at one level; guests come from the next higher one."""
    out = np.empty((len(rows), 1 << level), np.int32)
    for i, row in enumerate(rows):
        groups = 1 << (level + int(guest[i]))
        counts = np.frombuffer(row, np.uint8 if len(row) == groups else np.uint32)
        out[i] = counts.reshape(-1, 2).sum(1, dtype=np.int32) if guest[i] else counts
    return out


def _features(batches: Iterator[pa.RecordBatch], size: int, percent: int,
              frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Set size, class, group counts and the shingles by which a set is found.
    Copies after the first in a task pass on no shingles."""
    seen: set[int] = set()
    schema = pa.schema([("id", pa.int64()), ("n", pa.int32()), ("class", pa.int64()),
                        ("levels", pa.list_(pa.int32())), ("counts", pa.binary()), ("first", pa.list_(pa.int64()))])
    for batch in batches:
        for part in text_slices(batch, "text"):
            n, classes, levels, counts, first = [], [], [], [], []
            for shingles in _row_sets(part, size):
                n.append(len(shingles))
                if not len(shingles):
                    classes.append(None), levels.append(None), counts.append(None), first.append(None)
                    continue
                classes.append(_class_of(shingles))
                levels.append(_levels(len(shingles), percent))
                if classes[-1] in seen:
                    counts.append(None), first.append(None)
                    continue
                seen.add(classes[-1])
                counts.append(_group_counts(shingles, levels[-1][0]))
                take = len(shingles) - -(-percent * len(shingles) // 100) + 1
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    common = frequent[at] == shingles
                    shingles = np.concatenate([shingles[~common], shingles[common]])
                first.append(shingles[:take].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int32()), pa.array(classes, pa.int64()),
                 pa.array(levels, pa.list_(pa.int32())), pa.array(counts, pa.binary()), pa.array(first, pa.list_(pa.int64()))], schema=schema)


def _candidates(features: DataFrame, percent: int) -> DataFrame:
    """Edges between classes that share a leading shingle and pass the bound."""
    rows = features.where("first is not null").select("class", F.explode("first").alias("shingle"))
    block = Window.partitionBy("shingle")
    shared = (rows.select("class", F.min("class").over(block).alias("low"),
                          F.max("class").over(block).alias("high"), F.count("*").over(block).alias("held"),
                          F.bit_xor(F.xxhash64("class")).over(block).alias("all"))
              .where("low < high"))
    # blocks of the same classes are one block
    blocks = shared.select(F.xxhash64("low", "high", "held", "all").alias("block"), "class",
                           F.ceil(F.col("held") / BLOCK_CLASSES).cast("int").alias("k")).distinct()
    counts = features.where("counts is not null").groupBy("class").agg(
        F.first("levels").alias("levels"), F.first("counts").alias("counts"))
    tasks = _at_levels(_chunk_pairs(blocks).join(counts, "class"))
    return _by_task(tasks, "block").mapInArrow(
        lambda b: _link(b, "block", percent, exact=False), "src long, dst long")


def _verified(texts: DataFrame, clusters: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges between classes whose sets are similar enough."""
    members = _at_levels(clusters.select(F.col("node").alias("class"), "component").join(classes, "class"))
    weights = members.groupBy("component", "level").agg(
        F.ceil(F.sum("n") / CLUSTER_SHINGLES).cast("int").alias("k"))
    # a set without a partner of its own size or near it needs no check
    several = members.groupBy("component", "level").count().where("count > 1").drop("count")
    members = (members.join(weights, ["component", "level"]).join(several, ["component", "level"])
               .groupBy("id", "class", "component").agg(F.collect_list(F.struct("level", "guest", "k")).alias("at")))
    sets = texts.join(members, "id").mapInArrow(
        lambda b: _sets(b, size, percent),
        "class long, component long, at array<struct<level:int,guest:boolean,k:int>>, counts binary, shingles binary")
    tasks = _chunk_pairs(sets.select("*", F.inline("at")).drop("at"))
    return _by_task(tasks, "component").mapInArrow(
        lambda b: _link(b, "component", percent, exact=True), "src long, dst long")


def _at_levels(rows: DataFrame) -> DataFrame:
    """One row for each level at which a set is compared.  At the lower one it
    is a guest, which is compared only with the sets at home there."""
    return rows.select("*", F.posexplode("levels").alias("lower", "level")).withColumn(
        "guest", F.col("lower") == 1).drop("levels", "lower")


def _chunk_pairs(rows: DataFrame) -> DataFrame:
    """Deal each group into ``k`` chunks and give every row one copy for each
    pair of chunks that its own belongs to."""
    mine = F.pmod(F.xxhash64("class"), F.col("k")).cast("int")
    return (rows.withColumn("chunk", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
            .withColumns({"a": F.least("chunk", "other"), "b": F.greatest("chunk", "other")})
            .drop("other", "k"))


def _by_task(rows: DataFrame, key: str) -> DataFrame:
    task = [key, "level", "a", "b"]
    return rows.repartition(*task).sortWithinPartitions(*task)


def _sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = list(_row_sets(part, size))
            # a repeated id may carry another text, whose set is another class
            own = [len(s) > 0 and _class_of(s) == c for s, c in zip(sets, part.column("class").to_pylist())]
            part, sets = part.filter(pa.array(own)), [s for s, mine in zip(sets, own) if mine]
            if sets:
                yield pa.RecordBatch.from_pydict({
                    "class": part.column("class"), "component": part.column("component"), "at": part.column("at"),
                    "counts": pa.array([_group_counts(s, _levels(len(s), percent)[0]) for s in sets], pa.binary()),
                    "shingles": binary_column(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))})


def _link(batches: Iterator[pa.RecordBatch], key: str, percent: int, exact: bool) -> Iterator[pa.RecordBatch]:
    """Edges that connect the similar classes of each group."""
    src, dst = [], []
    for run in key_runs(batches, [key, "level", "a", "b"]):
        classes, at = np.unique(run.column("class").to_numpy(), return_index=True)
        if len(classes) > 1:
            run = run.take(pa.array(at))
            split = run.column("a")[0] != run.column("b")[0]
            part = run.column("chunk").to_numpy() if split else np.full(len(at), -1)
            verify = None
            if exact:
                sets = [np.frombuffer(s, np.uint64) for s in run.column("shingles").to_pylist()]

                def verify(x: int, y: int) -> bool:
                    shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    return 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared)
            guest = run.column("guest").to_numpy()
            points = _points(run.column("counts").to_pylist(), guest, run.column("level")[0].as_py())
            roots = link_overlapping(points, part, guest, percent, 100, verify).refresh()
            moved = np.flatnonzero(roots != np.arange(len(classes)))
            src.append(classes[moved]), dst.append(classes[roots[moved]])
        if len(src) >= 10_000:
            yield _edges(src, dst)
            src, dst = [], []
    yield _edges(src, dst)


def _edges(src: list[np.ndarray], dst: list[np.ndarray]) -> pa.RecordBatch:
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_pydict({"src": np.concatenate([none, *src]), "dst": np.concatenate([none, *dst])})


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents: five-word shingles, 80 % similarity."""
    return shingle_components(read_table(spark, folder, "documents"))
