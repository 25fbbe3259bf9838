"""Merchant id ranges of about equal numbers of orders.

Jobs that work slice by slice get uneven shares from ranges of equal width,
since ids lie dense in some regions and a few merchants have most orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

SLICES = 10


def _running_counts(rows: DataFrame, key: str) -> DataFrame:
    """``id, n, before, total``: rows of each id, of all smaller ids, and of all
    ids.  Ranges of ids are summed apart, so no task sees all of them."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("id")).agg(F.count("*").alias("n"))
    counts = write_version(counts.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "rows_per_id")
    parts = counts.groupBy("part").agg(F.sum("n").alias("held"))
    parts = parts.select("part", F.sum("held").over(Window.partitionBy()).alias("total"),
                         (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("id")) - F.col("n")
    return counts.join(F.broadcast(parts), "part").select("id", "n", (F.col("earlier") + within).alias("before"), "total")


def plan_slices(rows: DataFrame, key: str, slices: int = SLICES) -> DataFrame:
    """At most ``slices`` half-open ranges of ``key``: ``slice_no, start_id,
    end_id, row_num``.

    An id belongs to the slice in which the middle one of its rows falls when
    all rows stand in id order.  So a slice of several ids never holds more than
    twice the mean, and only a single id with more rows exceeds it.  Rows without
    an id belong to no slice; a table without ids has none.
    """
    middle = F.floor((2 * F.col("before") + F.col("n")) * slices / (2 * F.col("total")))
    ranges = _running_counts(rows, key).groupBy(middle.alias("slice")).agg(
        F.min("id").alias("start_id"), F.max("id").alias("last_id"), F.sum("n").alias("row_num"))
    in_order = Window.orderBy("slice")
    return ranges.select(F.row_number().over(in_order).alias("slice_no"), "start_id",
                         F.coalesce(F.lead("start_id").over(in_order), F.col("last_id") + 1).alias("end_id"), "row_num")


def merchant_slice_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Slices of the merchant-order extract."""
    return plan_slices(read_table(spark, folder, "shop_line_order"), "associator_id")
