"""Near-duplicate embeddings found with randomised binary codes.

Every vector is turned by one random rotation and keeps the signs of the
result, a binary code, and a correction factor.  From a code, the factor and
another vector follows an unbiased estimate of the two vectors' cosine with a
confidence bound.  Only pairs whose estimate may reach the threshold are
computed exactly, in double precision.

Pairs meet in buckets of vectors with equal stretches of code.  The stretches
are short and many enough for a pair at the threshold to meet at least once
with the probability ``RECALL``; closer pairs nearly always meet.  Equal
vectors are compared once for all, and large buckets are cut into chunks whose
pairs are separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import key_runs
from tillbook.llm.components import connected_components
from tillbook.llm.count_tree import Forest
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

CODE_BITS = 512
RECALL = 0.999
BUCKET_VECTORS = 64     # wished for in a bucket of unrelated vectors
CHUNK_VECTORS = 2048
CONFIDENCE = 4.0        # width of the bound, in standard deviations


@cache
def _rotation(size: int) -> np.ndarray:
    """The same random rotation on every machine, of vectors padded to the
    code's length."""
    wide = max(CODE_BITS, size)
    square = np.random.default_rng(20_240_229).standard_normal((wide, wide))
    return np.linalg.qr(square)[0][:, :size].astype(np.float32)


def bands(vectors: float, threshold: float) -> tuple[int, int]:
    """Bits in a stretch of code, and the number of stretches, for the largest
    number of vectors that are compared with each other."""
    agree = 1 - math.acos(threshold) / math.pi
    bits = max(2, math.ceil(math.log2(max(vectors, 1) / BUCKET_VECTORS)))
    while True:
        count = math.ceil(math.log(1 - RECALL) / math.log(1 - agree ** bits))
        if bits * count <= CODE_BITS or bits == 2:
            return bits, count
        bits -= 1


def vector_components(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of
    ``(vec_id, embedding, label)``.

    Vectors of equal labels link at a cosine of ``threshold`` or more.  A null
    label, and a vector that is null, empty, zero or has null or non-finite
    numbers, links with nothing.  Vectors of different lengths do not link.
    Repeated rows count as vectors of their own.  Other columns are ignored.
    """
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.when(
        usable, F.xxhash64("label", "embedding")).alias("class"))
    classes = write_version(
        rows.where("class is not null").groupBy("class").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vector_classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, count = bands(largest, threshold)
    links = write_version(_links(classes, threshold, bits, count), "vector_links")
    components = connected_components(links.select("class", "root"), "class", "root")
    named = (classes.select("class", "vec_id", "copies")
             .join(components.withColumnRenamed("node", "class"), "class", "left")
             .join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "class").join(named, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _links(classes: DataFrame, threshold: float, bits: int, count: int) -> DataFrame:
    """``(class, links, root)``: in each bucket, how many vectors a class links
    with, and a class of its component."""
    coded = classes.select("class", "copies", "label", "embedding").mapInArrow(
        lambda b: _coded(b, bits, count),
        "class long, copies long, label long, embedding array<float>, code binary, factor float, buckets array<long>")
    coded = write_version(coded, "vector_codes")
    buckets = coded.select("label", F.size("embedding").alias("size"), F.explode("buckets").alias("bucket"))
    held = (buckets.groupBy("label", "size", "bucket").agg(F.count("*").alias("held")).where("held > 1")
            .withColumn("k", F.ceil(F.col("held") / CHUNK_VECTORS).cast("int")).drop("held"))
    rows = (coded.withColumn("size", F.size("embedding")).withColumn("bucket", F.explode("buckets")).drop("buckets")
            .join(held, ["label", "size", "bucket"])
            .withColumn("chunk", F.pmod("class", F.col("k")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
            .withColumns({"a": F.least("chunk", "other"), "b": F.greatest("chunk", "other")}).drop("other", "k"))
    keys = ["label", "size", "bucket", "a", "b"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(lambda b: _compared(b, keys, threshold, bits), "class long, links long, root long"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _turned(vectors: np.ndarray) -> np.ndarray:
    units = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return units.astype(np.float32) @ _rotation(vectors.shape[1]).T


def _coded(batches: Iterator[pa.RecordBatch], bits: int, count: int) -> Iterator[pa.RecordBatch]:
    weights = 1 << np.arange(bits)
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            turned = _turned(_matrix(part.column("embedding")))
            signs = turned > 0
            values = signs[:, :bits * count].reshape(len(signs), count, bits) @ weights
            keys = values + (np.arange(count) << bits)
            yield pa.RecordBatch.from_pydict({
                "class": part.column("class"), "copies": part.column("copies"),
                "label": part.column("label").cast(pa.int64()), "embedding": part.column("embedding").cast(pa.list_(pa.float32())),
                "code": pa.array([s.tobytes() for s in np.packbits(signs, axis=1)], pa.binary()),
                "factor": pa.array(np.abs(turned).sum(1) / math.sqrt(turned.shape[1]), pa.float32()),
                "buckets": pa.array(list(keys), pa.list_(pa.int64()))})


def _compared(batches: Iterator[pa.RecordBatch], keys: list[str], threshold: float,
              bits: int) -> Iterator[pa.RecordBatch]:
    for run in key_runs(batches, keys):
        vectors = _matrix(run["embedding"]).astype(np.float64)
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = _turned(vectors)
        signs = np.unpackbits(np.frombuffer(b"".join(run["code"].to_pylist()), np.uint8).reshape(len(vectors), -1), axis=1)
        factor, copies = run["factor"].to_numpy(), run["copies"].to_numpy()
        chunk, split = run["chunk"].to_numpy(), run["a"][0] != run["b"][0]
        wide = turned.shape[1]
        slack = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(wide - 1)
        earlier = signs[:, :(run["bucket"][0].as_py() >> bits) * bits].reshape(len(signs), -1, bits)
        links, forest = np.zeros(len(vectors), np.int64), Forest(len(vectors))
        for at in range(0, len(vectors), 512):
            codes = signs[at:at + 512].astype(np.float32) * 2 - 1
            estimate = codes @ turned.T / math.sqrt(wide) / factor[at:at + 512, None]
            x, y = np.nonzero(estimate + slack[at:at + 512, None] >= threshold)
            x += at
            keep = (x < y) & ((chunk[x] != chunk[y]) | (not split))
            x, y = x[keep], y[keep]
            for cut in range(0, len(x), 1 << 15):
                a, b = x[cut:cut + (1 << 15)], y[cut:cut + (1 << 15)]
                near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
                a, b = a[near], b[near]
                # a pair that has met in an earlier bucket is counted there
                new = ~(earlier[a] == earlier[b]).all(2).any(1)
                a, b = a[new], b[new]
                links += np.bincount(a, copies[b], len(links)).astype(np.int64)
                links += np.bincount(b, copies[a], len(links)).astype(np.int64)
                for i, j in zip(a.tolist(), b.tolist()):
                    forest.join(i, j)
        linked = np.flatnonzero(links)
        classes = run["class"].to_numpy()
        roots = np.array([forest.root(i) for i in linked.tolist()], np.int64)
        yield pa.RecordBatch.from_pydict({"class": classes[linked], "links": links[linked], "root": classes[roots]})


def similar_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vector_components(read_table(spark, folder, "embeddings"))
