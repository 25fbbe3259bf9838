"""Current state of every merchant order, kept from the order stream.

The stream of extract rows is aggregated per ``line_order_id`` with
``max_by(row, update_time)`` in Spark's state store, so a row that
arrives after a later version of its order never overrides it.  Each
micro-batch's changed orders are appended to a change log under their
batch id (replays replace their own batch); the current-state table is
the latest compacted snapshot plus the newer batches, latest version per
order, and :func:`compact_state` folds the log into a new snapshot.
Nothing but the changed keys is written per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import latest_per_key, order_key
from tillbook.session import run_folder
from tillbook.streaming.common import (compact, read_merged, run_available, table_stream,
                                       write_batch)

KEY, VERSION = "line_order_id", "update_time"


def current_state_updates(stream: DataFrame, key: str = KEY,
                          version: str = VERSION) -> DataFrame:
    """Streaming aggregate emitting, per batch, the latest row of every
    key touched by the batch (update output mode)."""
    carried = [c for c in stream.columns if c != key]
    return (stream.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), order_key(version)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in carried]))


def _latest(df: DataFrame) -> DataFrame:
    return latest_per_key(df, KEY, VERSION)


def read_current_state(spark: SparkSession, table: str, schema) -> DataFrame:
    """The current-state table: latest snapshot plus newer change batches,
    latest version per order."""
    return read_merged(spark, table, schema, _latest)


def compact_state(spark: SparkSession, table: str, schema) -> int | None:
    """Fold the change batches into a new current-state snapshot."""
    return compact(spark, table, schema, _latest)


def run_order_state(spark: SparkSession, stream: DataFrame, table: str,
                    checkpoint: str) -> DataFrame:
    """Process what the stream holds now into the current-state table at
    ``table`` (its change log); return the current state.  Restarting with
    the same checkpoint continues where the last run stopped."""
    schema = stream.schema
    updates = current_state_updates(stream)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table + "/log", batch_id)

    run_available(updates.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return read_current_state(spark, table, schema)


def streaming_order_current_state_job(spark: SparkSession, folder: str,
                                      work: str | None = None) -> DataFrame:
    """Stream ``shop_line_order`` of ``folder`` into a current-state table."""
    work = work or run_folder(spark, "order_current_state")
    stream = table_stream(spark, folder, "shop_line_order")
    return run_order_state(spark, stream, work + "/table", work + "/checkpoint")
