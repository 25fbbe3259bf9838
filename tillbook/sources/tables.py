"""Reading the shop tables.

A "database" here is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``); a catalog namespace works the same way
through :func:`catalog_tables`.  Reads are lazy, so filters and column
choices made later reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Tables of the shop databases, in the order the audits report them.
SHOP_TABLES = (
    "opt_associator", "shop_line_order", "settle_sheet_item", "opt_my_member",
    "ord_order", "ord_order_goods_sku", "ord_after_sale_sku", "pro_goods",
    "pro_goods_sku", "easy_agent", "store_local_trade", "landing_file",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder database."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of a folder database, keyed by name."""
    return {name: read_table(spark, folder, name) for name in names}


def catalog_tables(spark: SparkSession, database: str | None = None,
                   exclude: Iterable[str] = ()) -> dict[str, DataFrame]:
    """Every table or view of a catalog namespace, minus ``exclude``."""
    skip = {name.lower() for name in exclude}
    found = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    out = {}
    for table in found:
        if table.name.lower() in skip:
            continue
        qualified = f"{database}.{table.name}" if database else table.name
        out[table.name] = spark.table(qualified)
    return out


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
