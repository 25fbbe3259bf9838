"""From raw documents to training shards.

``run`` drops toxic documents, keeps one of each group of near-duplicates, drops
documents that repeat the benchmark, mixes the sources by weight and writes
token shards.  Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontaminate import find_leaks
from tillbook.llm.jaccard_join import shingle_components
from tillbook.llm.source_mix import mix_documents
from tillbook.llm.token_shards import VOCABULARY, write_shards
from tillbook.llm.toxicity import CUTOFF, fit_toxicity, score_toxicity, training_rows
from tillbook.session import run_folder
from tillbook.sinks.tables import scratch_tables, write_table, write_version
from tillbook.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the cutoff."""
    model = fit_toxicity(training_rows(docs, read_table(spark, folder, "labels")))
    return score_toxicity(docs, model).where(F.col("toxicity") < CUTOFF).select(*docs.columns)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart that have no id, or one id for different texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest id in each group of near-duplicates; one
    without an id only if none has any.  Of repeated rows one stays."""
    ids = docs.select(_row_key(docs).alias("row"), "doc_id").distinct()
    with scratch_tables(spark):
        groups = write_version(shingle_components(docs.select(_row_key(docs).alias("row"), "text"), "row"), "near_duplicates")
        kept = write_table(groups.select("row", "component_id").distinct().join(ids, "row").groupBy("component_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
            .select("first.row"), run_folder(spark, "kept_rows"))
    repeated = not docs.groupBy(_row_key(docs)).count().where("count > 1").isEmpty()
    docs = docs.join(kept, _row_key(docs) == kept["row"], "left_semi")
    return docs.dropDuplicates(["doc_id", "text"]) if repeated else docs


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    leaks = find_leaks(docs.select(_row_key(docs).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    leaks = write_version(leaks.select(F.col("doc_id").alias("row")).distinct(), "benchmark_leaks")
    return docs.join(leaks, _row_key(docs) == leaks["row"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix reads it, to the nearest whole number.
    Only the document at which a source's last turn ends is read in part."""
    taken = mix_documents(docs.withColumn("doc_id", _row_key(docs))).groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times"))
    taken = write_version(taken.where("times > 0"), "mix_times").withColumnRenamed("doc_id", "row")
    return (docs.join(taken, _row_key(docs) == taken["row"])
            .withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns))


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shards of token ids in training order, and their index."""
    return write_shards(docs, run_folder(spark, "training_shards"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_version(stage(spark, docs, folder), name)
    return docs
