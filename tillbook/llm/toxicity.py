"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the n-grams it holds, hashed into a fixed table.  Each
is scaled by its naive Bayes log-count ratio, the log of how much more often
toxic texts hold it than others, and a logistic regression weighs the scaled
features.  N-grams that tell the classes apart too weakly are left out.

The model is fitted on at most ``TRAIN_ROWS`` labelled rows and is of fixed
size, so it can be sent to every task.  Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import text_slices
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

TRAIN_ROWS = 20_000     # labelled rows to fit on, at most
TRAIN_FEATURES = 8_000_000  # features of all those rows together that the driver fits on, about
BLOCK_FEATURES = 1 << 19  # features weighed in one array step
BLOCK_CHARS = 1 << 18   # characters whose n-grams are held at once
ORDERS = (3, 4, 5, 6)   # lengths of the n-grams
TABLE_BITS = 21
CHUNK_BITS = 15         # features counted by one task
FEATURES = 8192         # features in the model
CUTOFF = 0.7            # score from which on a text counts as toxic
_BASE = 0x9E3779B1


@dataclass
class ToxicityModel:
    place: np.ndarray    # feature table: position in ``weights``, 0 for features left out
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features = _held(texts, self.place)
        total = np.bincount(rows, self.weights[features], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _held(texts: pa.Array, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs of the texts; with ``place``, only
    its features, by their places."""
    lowered = [f" {(t or '').lower()} " for t in texts.to_pylist()]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars <= 32, np.uint32(32), chars)
    row_of = np.repeat(np.arange(len(lowered), dtype=np.int64), lengths)
    found = []
    for at in range(0, len(chars), BLOCK_CHARS):
        until = at + BLOCK_CHARS + max(ORDERS) - 1
        found.append(np.unique(np.concatenate([np.zeros(0, np.int64), *_ngrams(chars[at:until], row_of[at:until], place)])))
    pairs = found[0] if len(found) == 1 else np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
    return pairs >> TABLE_BITS, pairs & ((1 << TABLE_BITS) - 1)


def _ngrams(chars: np.ndarray, row_of: np.ndarray, place: np.ndarray | None) -> Iterator[np.ndarray]:
    """Pairs of row and feature, as one number, for each length of n-grams."""
    total, power = np.zeros(len(chars), np.uint32), 1
    for n in range(1, min(max(ORDERS), len(chars)) + 1):
        total = total[:len(chars) - n + 1] + chars[n - 1:] * np.uint32(power)
        power = power * _BASE & 0xFFFFFFFF
        if n not in ORDERS:
            continue
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
        feature = mixed >> np.uint32(32 - TABLE_BITS)
        whole = row_of[:len(feature)] == row_of[n - 1:]
        if place is not None:
            feature = place[feature]
            whole &= feature > 0
        at = np.flatnonzero(whole)
        yield row_of[at] << TABLE_BITS | feature[at]


def fit_toxicity(labelled: DataFrame, features: int = FEATURES) -> ToxicityModel:
    """Fit on rows of ``(text, toxic)``, whose number the caller bounds (see
    ``training_rows``).  If they hold more than ``TRAIN_FEATURES`` features
    together, as very long texts do, an even part of them is weighed.  Rows without a label are ignored.  Without rows
    of both classes the model gives every text the share of toxic rows."""
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = rows.mapInArrow(_count_features, "chunk int, toxic binary, clean binary, n_toxic long, n_clean long")
    chosen = counts.groupBy("chunk").applyInArrow(
        _ratios, "feature int, ratio double, weight double, n_toxic long, n_clean long").toPandas()
    n_toxic, n_clean = (int(chosen[c].max()) if len(chosen) else 0 for c in ("n_toxic", "n_clean"))
    place = np.zeros(1 << TABLE_BITS, np.int32)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return ToxicityModel(place, np.zeros(1), float(np.log(share / (1 - share))))
    chosen = chosen.dropna().sort_values(["weight", "feature"], ascending=[False, True])[:features]
    place[chosen["feature"].to_numpy().astype(np.int64)] = np.arange(1, len(chosen) + 1)
    ratio = np.concatenate([[0.0], chosen["ratio"].to_numpy()])

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_CHARS):
                at, feature = _held(part.column("text"), place)
                cuts = np.searchsorted(at, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.ListArray.from_arrays(
                    pa.array(cuts, pa.int32()), pa.array(feature, pa.int32()))], ["toxic", "features"])

    sample = write_version(rows.mapInArrow(held, "toxic int, features array<int>"), "toxicity_sample")
    share = TRAIN_FEATURES / max(sample.agg(F.sum(F.size("features"))).first()[0] or 0, 1)
    if share < 1:
        sample = sample.where(F.pmod(F.xxhash64("features"), F.lit(1 << 20)) < int(share * (1 << 20)))
    weights, bias = _logistic(sample.toArrow(), ratio)
    return ToxicityModel(place, weights * ratio, bias)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a task hold each feature."""
    counts, rows = np.zeros((2, 1 << TABLE_BITS), np.int32), [0, 0]
    for batch in batches:
        for part in text_slices(batch, "text", BLOCK_CHARS):
            at, feature = _held(part.column("text"))
            toxic = part.column("toxic").to_numpy() == 1
            for k in (0, 1):
                counts[k] += np.bincount(feature[toxic[at] == k], minlength=1 << TABLE_BITS).astype(np.int32)
                rows[k] += int((toxic == k).sum())
    if not sum(rows):
        return
    for chunk in range(1 << (TABLE_BITS - CHUNK_BITS)):
        clean, toxic = counts[:, chunk << CHUNK_BITS:(chunk + 1) << CHUNK_BITS]
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([chunk], pa.int32()), "toxic": [toxic.tobytes()], "clean": [clean.tobytes()],
            "n_toxic": [rows[1]], "n_clean": [rows[0]]})


def _ratios(parts: pa.Table) -> pa.Table:
    """Log-count ratios of a chunk's features, weighed by how far they stand
    out from chance."""
    toxic, clean = (sum(np.frombuffer(x, np.int32).astype(np.int64) for x in parts[c].to_pylist())
                    for c in ("toxic", "clean"))
    n_toxic, n_clean = (sum(parts[c].to_pylist()) for c in ("n_toxic", "n_clean"))
    p, q = toxic + 0.5, clean + 0.5
    ratio = np.log(p / (n_toxic + 1)) - np.log(q / (n_clean + 1))
    weight = np.abs(ratio) / np.sqrt(1 / p + 1 / q)
    best = np.flatnonzero((weight > 2) & (toxic + clean >= 3))
    first = parts["chunk"][0].as_py() << CHUNK_BITS
    # the last row carries the numbers of texts, even if no feature stands out
    return pa.table({"feature": pa.array([*(best + first), None], pa.int32()),
                     "ratio": pa.array([*ratio[best], None], pa.float64()),
                     "weight": pa.array([*weight[best], None], pa.float64()),
                     "n_toxic": [n_toxic] * (len(best) + 1), "n_clean": [n_clean] * (len(best) + 1)})


def _logistic(sample: pa.Table, ratio: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient steps,
    over rows of ``(toxic, features)``.  A feature's value is its ratio."""
    goal = sample["toxic"].to_numpy().astype(float)
    n, parts, first = len(goal), [], 0
    for lists in sample["features"].chunks:
        features = lists.flatten().to_numpy()
        rows = np.repeat(np.arange(first, first + len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        parts += [(rows[at:at + BLOCK_FEATURES], features[at:at + BLOCK_FEATURES])
                  for at in range(0, len(rows), BLOCK_FEATURES)]
        first += len(lists)

    def by_row(weights: np.ndarray) -> np.ndarray:
        values = weights * ratio
        return sum((np.bincount(rows, values[features], n) for rows, features in parts), np.zeros(n))

    def by_feature(errors: np.ndarray) -> np.ndarray:
        return ratio * sum((np.bincount(features, errors[rows], len(ratio)) for rows, features in parts), np.zeros(len(ratio)))

    weights = np.zeros(len(ratio) + 1)  # the last is the bias
    ahead, before = weights.copy(), weights
    # the largest eigenvalue of the features' second moments bounds the step
    probe = np.ones(len(ratio))
    for _ in range(8):
        probe = by_feature(by_row(probe / np.linalg.norm(probe))) / n
    step = 1 / (0.3 * (np.linalg.norm(probe) + 1) + penalty)
    for k in range(steps):
        margin = by_row(ahead[:-1]) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - goal) / n
        slope = np.append(by_feature(error), error.sum())
        slope[:-1] += penalty * ahead[:-1]
        weights = ahead - step * slope
        ahead = weights + k / (k + 3) * (weights - before)
        before = weights
    return weights[:-1], float(weights[-1])


def training_rows(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Texts and labels of at most ``train_rows`` labelled documents, spread
    evenly by a hash of their ids.  The picked ids are few by that bound and
    go to every task, so the texts are not shuffled."""
    picked = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity`` (0 to 1), which replaces one of
    that name.  Null and empty texts get the score of a text without features;
    repeated rows get equal scores."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col, BLOCK_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sent.value.scores(part.column(text_col)))], [*columns, "toxicity"])

    rows = docs.select(*columns)
    return rows.mapInArrow(score, rows.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  Rows whose id hashes to remainder 1 of 3
    are held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels").where(~held_out)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= CUTOFF).cast("int").alias("predicted"))
