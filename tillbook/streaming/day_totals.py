"""Per merchant and payment day order totals that follow order updates.

A later version of an order may change its status, payment day or
delete flag, which moves it between groups or removes it; a plain
streaming aggregation cannot retract.  So each micro-batch first stores
the newest version of every order it holds.  Then the earlier versions of
these orders are looked up among the stored ones: what an order counted
before is taken off and what it counts now is added, while an older or
repeated row changes nothing.  The deltas of each micro-batch are summed
per ``(merchant, day)`` and appended to the results log under the batch id
(a replayed batch replaces its own part); the current totals are the
latest compacted snapshot plus the newer batches.

Amounts travel as integer cents, so sums of retractions cancel exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from tillbook.functions.scalar import ntz_micros
from tillbook.operators.relational import latest_per_key
from tillbook.session import run_folder
from tillbook.streaming.common import (compact, logged_rows, read_merged, run_available, table_stream,
                                       write_batch)

VALID_ORDER_STATUSES = (1, 3, 4)

KEY, VERSION = "line_order_id", "ut"
ORDER_SCHEMA = StructType([
    StructField("line_order_id", LongType()), StructField("ut", LongType()),
    StructField("q", BooleanType()), StructField("assoc", LongType()),
    StructField("pday", IntegerType()), StructField("valid", BooleanType()),
    StructField("amount_c", LongType()), StructField("pay_c", LongType())])


def order_facts(orders: DataFrame) -> DataFrame:
    """What is stored of an order version, all non-NULL but the id."""
    valid = F.col("order_status").isin(list(VALID_ORDER_STATUSES))
    qualifies = ((F.col("delete_flag") == 0) & F.col("associator_id").isNotNull()
                 & F.col("payment_time").isNotNull())

    def cents(column):
        return (F.col(column) * 100).cast("bigint")

    return orders.select(
        F.col("line_order_id").cast("bigint").alias("line_order_id"),
        ntz_micros("update_time").alias("ut"),
        F.coalesce(qualifies, F.lit(False)).alias("q"),
        F.coalesce("associator_id", F.lit(0)).cast("bigint").alias("assoc"),
        F.coalesce(F.unix_date(F.to_date("payment_time")), F.lit(0)).alias("pday"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.coalesce(cents("order_amount"), F.lit(0)).alias("amount_c"),
        F.when(valid, F.coalesce(cents("pay_money"), F.lit(0))).otherwise(0).alias("pay_c"))


def _latest(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, KEY, VERSION)


def _contributions(versions: DataFrame, sign: int) -> DataFrame:
    """What each order adds to its group, or takes from it."""
    return versions.where("q").select(
        F.col("assoc").alias("associator_id"), F.col("pday").alias("pay_day"),
        F.lit(sign).cast("bigint").alias("d_count"),
        (F.col("valid").cast("bigint") * sign).alias("d_paid"),
        (F.col("amount_c") * sign).alias("d_amount"), (F.col("pay_c") * sign).alias("d_pay"))


def order_deltas(spark: SparkSession, orders: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store the order versions of a micro-batch in the log at ``orders`` and
    return what they change, compared with the versions of earlier batches."""
    write_batch(_latest(order_facts(batch)), orders + "/log", batch_id)
    logged = StructType([*ORDER_SCHEMA.fields, StructField("batch_id", LongType())])
    new = spark.read.schema(logged).parquet(orders + "/log").where(F.col("batch_id") == batch_id).drop("batch_id")
    stored = logged_rows(spark, orders, ORDER_SCHEMA, before=batch_id)
    if stored is None:
        return _contributions(new, 1)
    touched = new.select(F.col(KEY).alias("touched"))
    old = _latest(stored.join(touched, F.col(KEY).eqNullSafe(F.col("touched")), "left_semi"))
    return _contributions(_latest(new.unionByName(old)), 1).unionByName(_contributions(old, -1))


DELTA_SCHEMA = StructType([
    StructField("associator_id", LongType()), StructField("pay_day", IntegerType()),
    StructField("d_count", LongType()), StructField("d_paid", LongType()),
    StructField("d_amount", LongType()), StructField("d_pay", LongType())])


def sum_deltas(deltas: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Totals per (merchant, day) from delta rows.  Sums of sums, so it
    also folds a snapshot with newer deltas.  With ``drop_empty``, groups
    left without orders are dropped (all their amounts have cancelled);
    a single batch's net change keeps them, since an order may move
    within a group and change only its amounts."""
    keys = ["associator_id", "pay_day"]
    out = (deltas.groupBy(*keys)
           .agg(*[F.sum(c).cast("bigint").alias(c)
                  for c in ("d_count", "d_paid", "d_amount", "d_pay")]))
    return out.filter(F.col("d_count") != 0) if drop_empty else out


def as_report(totals: DataFrame) -> DataFrame:
    def money(c):
        return (F.col(c).cast("decimal(28,0)") / 100).cast("decimal(28,2)")

    return totals.select(
        "associator_id", F.date_from_unix_date("pay_day").alias("pay_date"),
        F.col("d_count").alias("order_count"), F.col("d_paid").alias("paid_count"),
        money("d_amount").alias("order_amount"), money("d_pay").alias("pay_money"))


def read_day_totals(spark: SparkSession, results: str) -> DataFrame:
    """Current totals: latest snapshot plus newer delta batches."""
    return as_report(read_merged(spark, results, DELTA_SCHEMA, sum_deltas))


def compact_day_totals(spark: SparkSession, results: str) -> int | None:
    upto = compact(spark, results, DELTA_SCHEMA, sum_deltas)
    compact(spark, results + "/orders", ORDER_SCHEMA, _latest)
    return upto


def run_day_totals(spark: SparkSession, stream: DataFrame, results: str,
                   checkpoint: str) -> DataFrame:
    """Process what the stream holds now; each batch appends its summed
    deltas to the results log.  Returns the current totals."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        deltas = order_deltas(spark, results + "/orders", batch, batch_id)
        write_batch(sum_deltas(deltas, drop_empty=False), results + "/log", batch_id)

    run_available(stream.writeStream.outputMode("append").foreachBatch(merge), checkpoint)
    return read_day_totals(spark, results)


def streaming_merchant_day_totals_job(spark: SparkSession, folder: str,
                                      work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "merchant_day_totals")
    stream = table_stream(spark, folder, "shop_line_order")
    return run_day_totals(spark, stream, work + "/results", work + "/checkpoint")


# ------------------------------------- expected results, as DuckDB SQL

MERCHANT_DAY_TOTALS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY update_time DESC) AS rn
    FROM shop_line_order) WHERE rn = 1)
SELECT associator_id, CAST(payment_time AS DATE) AS pay_date,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(COUNT(*) FILTER (WHERE order_status IN (1,3,4)) AS BIGINT) AS paid_count,
       CAST(SUM(order_amount) AS DECIMAL(28,2)) AS order_amount,
       CAST(COALESCE(SUM(CASE WHEN order_status IN (1,3,4) THEN pay_money END), 0)
            AS DECIMAL(28,2)) AS pay_money
FROM cur
WHERE delete_flag = 0 AND associator_id IS NOT NULL AND payment_time IS NOT NULL
GROUP BY 1, 2
"""

ORDER_CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY update_time DESC) AS rn
  FROM shop_line_order) WHERE rn = 1
"""
