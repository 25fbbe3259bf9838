"""Correcting stored merchant snapshots after late order updates.

A late version of an order changes its merchant's old and new payment days
and, through the days without a transaction, any day after.  Only merchants
with late orders are computed again, and of them only what comes from orders:
settlements and referrals are taken from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import latest_per_key
from tillbook.plans.snapshot import (ORDER_COLUMNS, ORDER_MEASURES, SNAPSHOT_COLUMNS, merchant_snapshot, read_snapshot,
                                     write_days)
from tillbook.sinks.tables import write_version

FROM_ORDERS = ("order_num", "valid_order_num", *ORDER_MEASURES, "no_transaction_day")
KEYS = ["associator_id", "date_date"]


def changed_rows(stored: DataFrame, merchants: DataFrame, sheets: DataFrame, members: DataFrame,
                 known: DataFrame, late: DataFrame, start, end) -> DataFrame:
    """New values of the ``stored`` rows in ``[start, end)`` that late orders change.

    ``known`` holds the order versions that the stored rows were made from.
    An order may move to another merchant; both are corrected.
    """
    versions = known.select(*ORDER_COLUMNS).unionByName(late.select(*ORDER_COLUMNS))
    moved = versions.join(late.select("line_order_id").distinct(), "line_order_id", "left_semi")
    touched = moved.select("associator_id").distinct()
    orders = latest_per_key(versions, "line_order_id", "update_time").join(touched, "associator_id", "left_semi")
    again = merchant_snapshot(merchants.join(touched, "associator_id", "left_semi"), orders,
                              sheets.limit(0), members.limit(0), start, end, orders_current=True)
    again = again.select(*KEYS, F.struct(*FROM_ORDERS).alias("new"))
    differs = ~F.struct(*FROM_ORDERS).eqNullSafe(F.col("new"))
    return stored.join(again, KEYS).where(differs).select(
        *[F.col(f"new.{c}").alias(c) if c in FROM_ORDERS else F.col(c) for c in SNAPSHOT_COLUMNS])


def restate(target: str, merchants: DataFrame, sheets: DataFrame, members: DataFrame,
            known: DataFrame, late: DataFrame, start, end) -> DataFrame:
    """Correct the snapshot table at ``target`` and return the rows that
    changed.  Days without a change are not written again.  A run
    that stops can be repeated."""
    spark = merchants.sparkSession
    stored = read_snapshot(spark, target)
    changed = write_version(changed_rows(stored, merchants, sheets, members, known, late, start, end), "restated_rows")
    days = changed.select("date_date").distinct()
    kept = stored.join(F.broadcast(days), "date_date", "left_semi").join(changed, KEYS, "left_anti")
    write_days(write_version(kept.select(*SNAPSHOT_COLUMNS).unionByName(changed), "restated_days"), target)
    return changed
