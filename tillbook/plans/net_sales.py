"""Net sales per product: units sold minus units returned.

Orders of the qualifying types are semi-joined to their lines, each
line's returns are summed first (so a line returned in several steps
still counts its units once), and the per-line figures are summed per
product.  The product table supplies the routing key (``sharding_key``)
and drops unknown products.  The result feeds the product table's sales
counter, either directly (:func:`net_sales_apply_job`) or as rendered
insert-or-update statements (:func:`bulk_upsert_statements`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.scalar import ts_ntz
from tillbook.operators.mutations import assign_matched
from tillbook.operators.render import render_bulk_upsert
from tillbook.sinks.tables import write_text, write_version, read_whole_files
from tillbook.session import run_folder
from tillbook.sources.tables import read_table

# Order types whose lines count as sales.
SALE_ORDER_TYPES = (2, 3, 4, 5, 7)

# Columns of the rendered insert-or-update, and the constant filler
# values of the ones a new product row would need; they never apply to
# known products.
UPSERT_COLUMNS = ("goods_id", "real_sales_num", "sharding_key", "category_id",
                  "supplier_id", "type_id", "brand_id", "name", "new_time",
                  "carriage_time", "article_no")
UPSERT_FILLER = {"category_id": "0", "supplier_id": "0", "type_id": "0", "brand_id": "0",
                 "name": '""', "new_time": '"1991-01-01"', "carriage_time": '"1991-01-01"',
                 "article_no": '""'}


def net_sales(orders: DataFrame, lines: DataFrame, returns: DataFrame,
              goods: DataFrame, order_types: Sequence[int] = SALE_ORDER_TYPES,
              created_from=None, created_to=None, fanout: bool = False) -> DataFrame:
    """``goods_id, sku_num, return_num, sales_num, sharding_key``.

    ``created_from``/``created_to`` restrict orders to a half-open
    creation-time range.  ``fanout=True`` reproduces the older figures in
    which a line with k returns counts its units k times.
    """
    cond = F.col("order_type").isin(list(order_types))
    if created_from is not None:
        cond = cond & (F.col("create_time") >= ts_ntz(created_from))
    if created_to is not None:
        cond = cond & (F.col("create_time") < ts_ntz(created_to))
    qualifying = orders.filter(cond).select("order_id")
    sold = (lines.select("order_goods_sku_id", "order_id", "goods_id",
                         F.coalesce(F.col("num"), F.lit(0)).cast("bigint").alias("num"))
            .join(qualifying, "order_id", "left_semi"))
    returned = returns.select(
        "order_goods_sku_id",
        F.coalesce(F.col("after_sale_goods_num"), F.lit(0)).cast("bigint").alias("ret"))
    if not fanout:
        returned = returned.groupBy("order_goods_sku_id").agg(F.sum("ret").alias("ret"))
    per_line = sold.join(returned, "order_goods_sku_id", "left")
    per_goods = per_line.groupBy("goods_id").agg(
        F.sum("num").alias("sku_num"),
        F.coalesce(F.sum("ret"), F.lit(0)).cast("bigint").alias("return_num"))
    keyed = goods.select("goods_id", "sharding_key")
    return (per_goods.join(keyed, "goods_id", "inner")
            .select("goods_id", "sku_num", "return_num",
                    (F.col("sku_num") - F.col("return_num")).alias("sales_num"),
                    "sharding_key"))


def _inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "ord_order"),
            read_table(spark, folder, "ord_order_goods_sku"),
            read_table(spark, folder, "ord_after_sale_sku"),
            read_table(spark, folder, "pro_goods"))


def bulk_upsert_statements(sales: DataFrame, by_shard: bool = False) -> DataFrame:
    """Render net sales as multi-row insert-or-update statements of the
    sales counter.

    With ``by_shard`` there is one statement per routing key holding only
    that key's products (``sharding_key, goods_count, statement``);
    otherwise one statement for all (``statement``).  Tuples are in
    ascending goods id; no statement is rendered for no goods.  The
    statement size is bounded by the product catalogue, not by the order
    volume.
    """
    rows = sales.select("goods_id", F.col("sales_num").alias("real_sales_num"), "sharding_key")
    rendered = render_bulk_upsert(rows, "pro_goods", UPSERT_COLUMNS, ["real_sales_num"],
                                  "goods_id", UPSERT_FILLER,
                                  group_by=["sharding_key"] if by_shard else [])
    if by_shard:
        return rendered.select("sharding_key", F.col("row_count").alias("goods_count"),
                               "statement")
    return rendered.select("statement")


# ---------------------------------------------------------------- jobs

def net_sales_per_goods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales of every product over the qualifying order types."""
    return net_sales(*_inputs(spark, folder))


def net_sales_by_period_job(spark: SparkSession, folder: str,
                            start: str = "2024-02-01", end: str = "2024-03-01") -> DataFrame:
    """Net sales for orders created in ``[start, end)``."""
    return net_sales(*_inputs(spark, folder), created_from=start, created_to=end)


def net_sales_legacy_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales as the older figures had them (units counted per return)."""
    return net_sales(*_inputs(spark, folder), fanout=True)


def net_sales_apply_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product table with ``real_sales_num`` set from net sales."""
    orders, lines, returns, goods = _inputs(spark, folder)
    sales = net_sales(orders, lines, returns, goods)
    updated = assign_matched(goods, sales, "goods_id", {"real_sales_num": "sales_num"})
    return write_version(updated, "pro_goods_net_sales")


def net_sales_bulk_upsert_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one insert-or-update statement as a text file and return it."""
    stmt = bulk_upsert_statements(net_sales(*_inputs(spark, folder)))
    path = write_text(stmt.coalesce(1), run_folder(spark, "net_sales_upsert_sql"), "statement")
    written = read_whole_files(spark, path).filter(F.col("value") != "")
    return written.select(F.regexp_replace("value", "\n$", "").alias("statement"))


def net_sales_upsert_sql_per_shard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one statement file per routing key; return the statements."""
    stmts = bulk_upsert_statements(net_sales(*_inputs(spark, folder)), by_shard=True)
    path = run_folder(spark, "net_sales_upsert_sql_by_shard")
    stmts.write.parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_text(written, path + "/files", "statement", partition_by=["sharding_key"])
    return written.select("sharding_key", "goods_count", "statement")


# ------------------------------------- expected results, as DuckDB SQL

NET_SALES_PER_GOODS_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7))
), ret AS (
  SELECT order_goods_sku_id, SUM(COALESCE(after_sale_goods_num, 0)) AS ret
  FROM ord_after_sale_sku GROUP BY order_goods_sku_id
), per_goods AS (
  SELECT goods_id, CAST(SUM(num) AS BIGINT) AS sku_num,
         CAST(COALESCE(SUM(ret), 0) AS BIGINT) AS return_num
  FROM lines LEFT JOIN ret USING (order_goods_sku_id) GROUP BY goods_id
)
SELECT p.goods_id, p.sku_num, p.return_num, p.sku_num - p.return_num AS sales_num,
       g.sharding_key
FROM per_goods p JOIN pro_goods g USING (goods_id)
"""

NET_SALES_BY_PERIOD_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7)
                       AND create_time >= TIMESTAMP '2024-02-01'
                       AND create_time < TIMESTAMP '2024-03-01')
), ret AS (
  SELECT order_goods_sku_id, SUM(COALESCE(after_sale_goods_num, 0)) AS ret
  FROM ord_after_sale_sku GROUP BY order_goods_sku_id
), per_goods AS (
  SELECT goods_id, CAST(SUM(num) AS BIGINT) AS sku_num,
         CAST(COALESCE(SUM(ret), 0) AS BIGINT) AS return_num
  FROM lines LEFT JOIN ret USING (order_goods_sku_id) GROUP BY goods_id
)
SELECT p.goods_id, p.sku_num, p.return_num, p.sku_num - p.return_num AS sales_num,
       g.sharding_key
FROM per_goods p JOIN pro_goods g USING (goods_id)
"""

NET_SALES_LEGACY_FANOUT_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7))
), per_goods AS (
  SELECT goods_id, CAST(SUM(num) AS BIGINT) AS sku_num,
         CAST(COALESCE(SUM(COALESCE(r.after_sale_goods_num, 0)), 0) AS BIGINT) AS return_num
  FROM lines LEFT JOIN ord_after_sale_sku r USING (order_goods_sku_id) GROUP BY goods_id
)
SELECT p.goods_id, p.sku_num, p.return_num, p.sku_num - p.return_num AS sales_num,
       g.sharding_key
FROM per_goods p JOIN pro_goods g USING (goods_id)
"""

NET_SALES_APPLIED_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7))
), ret AS (
  SELECT order_goods_sku_id, SUM(COALESCE(after_sale_goods_num, 0)) AS ret
  FROM ord_after_sale_sku GROUP BY order_goods_sku_id
), sales AS (
  SELECT goods_id, CAST(SUM(num) - COALESCE(SUM(ret), 0) AS BIGINT) AS sales_num
  FROM lines LEFT JOIN ret USING (order_goods_sku_id) GROUP BY goods_id
)
SELECT g.goods_id, g.name, g.article_no, g.category_id, g.supplier_id, g.type_id,
       g.brand_id, g.supplier_price,
       CASE WHEN s.goods_id IS NOT NULL THEN s.sales_num ELSE g.real_sales_num END
         AS real_sales_num,
       g.sharding_key, g.new_time, g.carriage_time
FROM pro_goods g LEFT JOIN sales s USING (goods_id)
"""

NET_SALES_UPSERT_STATEMENT_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7))
), ret AS (
  SELECT order_goods_sku_id, SUM(COALESCE(after_sale_goods_num, 0)) AS ret
  FROM ord_after_sale_sku GROUP BY order_goods_sku_id
), sales AS (
  SELECT goods_id, CAST(SUM(num) - COALESCE(SUM(ret), 0) AS BIGINT) AS sales_num
  FROM lines LEFT JOIN ret USING (order_goods_sku_id) GROUP BY goods_id
), t AS (
  SELECT s.goods_id, g.sharding_key,
         '(' || s.goods_id || ', ' || s.sales_num || ', ' || g.sharding_key
             || ', 0, 0, 0, 0, "", "1991-01-01", "1991-01-01", "")' AS line
  FROM sales s JOIN pro_goods g USING (goods_id)
)
SELECT 'INSERT INTO pro_goods(goods_id, real_sales_num, sharding_key, category_id, '
       || 'supplier_id, type_id, brand_id, name, new_time, carriage_time, article_no) VALUES'
       || chr(10) || string_agg(line, ',' || chr(10) ORDER BY goods_id) || chr(10)
       || 'ON DUPLICATE KEY UPDATE real_sales_num = VALUES(real_sales_num);' AS statement
FROM t HAVING count(*) > 0
"""

NET_SALES_UPSERT_STATEMENT_PER_SHARD_SQL = """
WITH lines AS (
  SELECT l.order_goods_sku_id, l.goods_id, COALESCE(l.num, 0) AS num
  FROM ord_order_goods_sku l
  WHERE l.order_id IN (SELECT order_id FROM ord_order WHERE order_type IN (2,3,4,5,7))
), ret AS (
  SELECT order_goods_sku_id, SUM(COALESCE(after_sale_goods_num, 0)) AS ret
  FROM ord_after_sale_sku GROUP BY order_goods_sku_id
), sales AS (
  SELECT goods_id, CAST(SUM(num) - COALESCE(SUM(ret), 0) AS BIGINT) AS sales_num
  FROM lines LEFT JOIN ret USING (order_goods_sku_id) GROUP BY goods_id
), t AS (
  SELECT s.goods_id, g.sharding_key,
         '(' || s.goods_id || ', ' || s.sales_num || ', ' || g.sharding_key
             || ', 0, 0, 0, 0, "", "1991-01-01", "1991-01-01", "")' AS line
  FROM sales s JOIN pro_goods g USING (goods_id)
)
SELECT sharding_key, CAST(count(*) AS BIGINT) AS goods_count,
       'INSERT INTO pro_goods(goods_id, real_sales_num, sharding_key, category_id, '
       || 'supplier_id, type_id, brand_id, name, new_time, carriage_time, article_no) VALUES'
       || chr(10) || string_agg(line, ',' || chr(10) ORDER BY goods_id) || chr(10)
       || 'ON DUPLICATE KEY UPDATE real_sales_num = VALUES(real_sales_num);' AS statement
FROM t GROUP BY sharding_key
"""
