"""Product prices from SKU prices.

A product's supplier price is the lowest retail price among its SKUs
(deleted SKUs included).  The update is applied either as one set
operation over the product table, or rendered as one UPDATE statement
per product for a live database (optionally paged in a stable order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.mutations import update_from_aggregate
from tillbook.operators.render import render_updates
from tillbook.session import run_folder
from tillbook.sinks.tables import write_text, write_version
from tillbook.sources.tables import read_table


def lowest_sku_price(skus: DataFrame) -> DataFrame:
    """``goods_id, min_price`` for goods with at least one non-NULL price."""
    return (skus.filter(F.col("retail_price").isNotNull())
            .groupBy("goods_id").agg(F.min("retail_price").alias("min_price")))


def price_from_skus(goods: DataFrame, skus: DataFrame) -> DataFrame:
    """The product table with ``supplier_price`` set to the lowest SKU
    price where one exists; other rows and columns unchanged."""
    return update_from_aggregate(goods, lowest_sku_price(skus), "goods_id",
                                 "supplier_price", "min_price")


def price_update_statements(skus: DataFrame) -> DataFrame:
    """``goods_id, min_price, execute_sql``: one UPDATE per product, the
    price as a two-place number and the id as a double-quoted string."""
    low = lowest_sku_price(skus).select(
        F.col("goods_id").alias("id"), "min_price",
        F.col("goods_id").cast("string").alias("goods_id"),
        F.col("min_price").alias("supplier_price"))
    rendered = render_updates(low, "pro_goods", ["supplier_price"], ["goods_id"], quote='"',
                              keep=["id", "min_price"])
    return rendered.select(F.col("id").alias("goods_id"), "min_price", "execute_sql")


def statement_page(statements: DataFrame, offset: int = 0, limit: int = 1000,
                   order_by: str = "goods_id") -> DataFrame:
    """One page of statements in a total order (``order_by`` must be a
    unique key); a top-k, so only ``offset + limit`` rows per task move."""
    return statements.orderBy(order_by).offset(offset).limit(limit)


# ---------------------------------------------------------------- jobs

def goods_price_from_sku_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product table with prices from the SKUs; return it."""
    updated = price_from_skus(read_table(spark, folder, "pro_goods"),
                              read_table(spark, folder, "pro_goods_sku"))
    return write_version(updated, "pro_goods_price")


def price_update_statements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the UPDATE statements as text, one per line; return them."""
    path = run_folder(spark, "price_update_statements")
    stmts = price_update_statements(read_table(spark, folder, "pro_goods_sku"))
    stmts.write.parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_text(written, path + "/sql", "execute_sql")
    return written


def price_update_statement_page_job(spark: SparkSession, folder: str,
                                    offset: int = 0, limit: int = 1000) -> DataFrame:
    """The first page of statements by ascending goods id."""
    stmts = price_update_statements(read_table(spark, folder, "pro_goods_sku"))
    return statement_page(stmts, offset, limit)


# ------------------------------------- expected results, as DuckDB SQL

GOODS_PRICE_FROM_SKU_SQL = """
WITH low AS (SELECT goods_id, MIN(retail_price) AS p FROM pro_goods_sku
             WHERE retail_price IS NOT NULL GROUP BY goods_id)
SELECT g.goods_id, g.name, g.article_no, g.category_id, g.supplier_id, g.type_id,
       g.brand_id, COALESCE(low.p, g.supplier_price) AS supplier_price,
       g.real_sales_num, g.sharding_key, g.new_time, g.carriage_time
FROM pro_goods g LEFT JOIN low USING (goods_id)
"""

PRICE_UPDATE_STATEMENTS_SQL = """
SELECT goods_id, MIN(retail_price) AS min_price,
       'UPDATE pro_goods SET supplier_price=' || CAST(MIN(retail_price) AS VARCHAR)
       || ' WHERE goods_id="' || CAST(goods_id AS VARCHAR) || '";' AS execute_sql
FROM pro_goods_sku WHERE retail_price IS NOT NULL GROUP BY goods_id
"""

PRICE_UPDATE_STATEMENT_PAGE_SQL = PRICE_UPDATE_STATEMENTS_SQL + \
    " ORDER BY goods_id LIMIT 1000 OFFSET 0"
