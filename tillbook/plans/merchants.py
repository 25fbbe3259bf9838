"""Merchant and merchant-order jobs.

The merchant-order extract (``shop_line_order``) arrives with repeats: a
later version of an order carries a later ``update_time``, and some rows
are exact copies.  Loading it into a keyed table follows the database's
row-by-row rules, computed as per-key aggregates (see
:mod:`tillbook.operators.mutations`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.scalar import ts_ntz
from tillbook.operators.mutations import insert_ignore, upsert
from tillbook.operators.relational import half_open
from tillbook.session import run_folder, run_timestamp
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sinks.tables import scratch_tables, write_version
from tillbook.sources.tables import read_table

# Columns a later version of a merchant order overwrites on conflict.
ORDER_STATUS_COLUMNS = ("order_status", "delete_flag", "pay_money", "payment_time",
                        "update_time")


# Rows of the stored order table in one bucket, about.
BUCKET_ROWS = 5_000_000


def id_bounds(merchants: DataFrame, key: str = "associator_id") -> DataFrame:
    """``min_id, max_id, merchant_count`` in one pass, to plan id slices."""
    return merchants.agg(F.min(key).alias("min_id"), F.max(key).alias("max_id"),
                         F.count(F.lit(1)).alias("merchant_count"))


def location_label(merchants: DataFrame) -> DataFrame:
    """``province--city`` per merchant, NULL when either part is NULL."""
    return merchants.select(
        "associator_id",
        F.concat(F.col("province_name"), F.lit("--"), F.col("city_name")).alias("location"))


def id_range(df: DataFrame, low: int, high: int, key: str = "associator_id") -> DataFrame:
    """Rows with ``low <= key < high`` (NULL keys excluded).  The predicate
    reaches the Parquet scan, so row groups outside the range are skipped."""
    return df.filter(half_open(key, low, high))


def empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


def load_upsert(extract: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge the order extract into a keyed order table: new orders are
    inserted whole, known ones get their status columns overwritten."""
    target = empty_like(extract) if target is None else target
    return upsert(target, extract, "line_order_id", ORDER_STATUS_COLUMNS, "update_time")


def load_insert_ignore(extract: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Load the order extract keeping each order's first row only."""
    target = empty_like(extract) if target is None else target
    return insert_ignore(target, extract, "line_order_id", "update_time")


def remark_search(orders: DataFrame, pattern: str, since) -> DataFrame:
    """Distinct ids of orders created from ``since`` whose buyer remark
    matches the SQL ``LIKE`` ``pattern`` case-insensitively."""
    return (orders.filter((F.col("creation_time") >= ts_ntz(since))
                          & F.col("buyer_remark").ilike(pattern))
            .select("line_order_id").distinct())


# ---------------------------------------------------------------- jobs

def merchant_id_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return id_bounds(read_table(spark, folder, "opt_associator"))


def merchant_location_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return location_label(read_table(spark, folder, "opt_associator"))


def merchant_range_read_job(spark: SparkSession, folder: str,
                            low: int = 0, high: int = 200000) -> DataFrame:
    return id_range(read_table(spark, folder, "shop_line_order"), low, high)


def order_extract_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows removed; differing versions all kept."""
    return read_table(spark, folder, "shop_line_order").distinct()


def merchant_order_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current-state order table built by upsert; return it."""
    return write_version(load_upsert(read_table(spark, folder, "shop_line_order")),
                         "shop_line_order_upsert")


def merge_daily_orders(orders: DataFrame, path: str, buckets: int) -> DataFrame:
    """Merge an order extract into the stored table at ``path``, the rows of one
    update day at a time, and return what each day did: ``batch_date, row_num,
    inserted_num, updated_num, total_num``.  Days that were merged before are
    skipped, so a run that was stopped goes on where it ended.  The
    number of ``buckets`` stays with the table."""
    spark = orders.sparkSession
    table = KeyedTable(spark, path, orders.schema, ["line_order_id"], buckets)
    with scratch_tables(spark):
        by_day = write_version(orders.withColumn("day", F.to_date("update_time").cast("string")), "order_batches", ["day"])
        by_day = by_day.withColumn("day", F.col("day").cast("string"))
        touched = table.touched(by_day, "day").collect()
        for day in sorted({row["day"] for row in touched}):
            batch = by_day.filter(F.col("day") == day).drop("day")
            table.merge(batch, day, lambda stored, new: load_upsert(new, stored), [row for row in touched if row["day"] == day])
    log = [(e["label"], e["rows"], e["inserted"], e["updated"], e["total"]) for e in table.manifest()["log"]]
    return spark.createDataFrame(log, "day string, row_num long, inserted_num long, updated_num long, total_num long").select(
        F.to_date("day").alias("batch_date"), "row_num", "inserted_num", "updated_num", "total_num")


def order_table_daily_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_line_order")
    return merge_daily_orders(orders, run_folder(spark, "order_table"), 2 + orders.count() // BUCKET_ROWS)


def merchant_order_insert_ignore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first-version order table built by insert-ignore; return it."""
    return write_version(load_insert_ignore(read_table(spark, folder, "shop_line_order")),
                         "shop_line_order_insert_ignore")


REMARK_SEARCH_QUERY = """
SELECT DISTINCT line_order_id FROM {orders}
WHERE creation_time >= CAST(:since AS TIMESTAMP_NTZ) AND buyer_remark ILIKE :pattern
"""


def remark_pattern_search_job(spark: SparkSession, folder: str,
                              pattern: str = "%gift%wrap%",
                              since: str = "2024-02-01") -> DataFrame:
    """Bind the pattern and date by name, export the ids as CSV under a
    timestamped name and return the ids read back from the export."""
    orders = read_table(spark, folder, "shop_line_order")
    ids = spark.sql(REMARK_SEARCH_QUERY, args={"since": since, "pattern": pattern},
                    orders=orders)
    path = f"{run_folder(spark, 'remark_pattern_search')}/line_orders_{run_timestamp()}"
    ids.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema("line_order_id bigint").csv(path)


# ------------------------------------- expected results, as DuckDB SQL

MERCHANT_ID_BOUNDS_SQL = """
SELECT MIN(associator_id) AS min_id, MAX(associator_id) AS max_id,
       CAST(COUNT(*) AS BIGINT) AS merchant_count FROM opt_associator
"""

MERCHANT_LOCATION_LABEL_SQL = """
SELECT associator_id, province_name || '--' || city_name AS location FROM opt_associator
"""

MERCHANT_RANGE_READ_SQL = """
SELECT * FROM shop_line_order WHERE associator_id >= 0 AND associator_id < 200000
"""

ORDER_EXTRACT_DISTINCT_SQL = "SELECT DISTINCT * FROM shop_line_order"

MERCHANT_ORDER_UPSERT_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_order_id
                                              ORDER BY update_time) AS rn
                 FROM shop_line_order) WHERE rn = 1),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_order_id
                                              ORDER BY update_time DESC) AS rn
                 FROM shop_line_order) WHERE rn = 1)
SELECT f.line_order_id, f.order_no, f.associator_id, l.order_status, l.delete_flag,
       f.order_amount, l.pay_money, f.silver_cattle, f.red_cattle, f.discount,
       f.creation_time, l.payment_time, l.update_time, f.buyer_remark
FROM first f JOIN last l USING (line_order_id)
"""

ORDER_TABLE_DAILY_MERGE_SQL = """
WITH days AS (SELECT CAST(update_time AS DATE) AS batch_date, line_order_id,
                     CAST(MIN(update_time) OVER (PARTITION BY line_order_id) AS DATE) AS first_date FROM shop_line_order)
SELECT batch_date, COUNT(*) AS row_num, COUNT(DISTINCT line_order_id) FILTER (batch_date = first_date) AS inserted_num,
       COUNT(DISTINCT line_order_id) FILTER (batch_date > first_date) AS updated_num,
       CAST(SUM(COUNT(DISTINCT line_order_id) FILTER (batch_date = first_date)) OVER (ORDER BY batch_date) AS BIGINT) AS total_num
FROM days GROUP BY batch_date
"""

MERCHANT_ORDER_INSERT_IGNORE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY update_time) AS rn
  FROM shop_line_order) WHERE rn = 1
"""

REMARK_PATTERN_SEARCH_SQL = """
SELECT DISTINCT line_order_id FROM shop_line_order
WHERE creation_time >= TIMESTAMP '2024-02-01' AND buyer_remark ILIKE '%gift%wrap%'
"""
