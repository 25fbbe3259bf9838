"""Table copies: batched archive copy, copy by position.

A batched copy checks for duplicate keys as one anti/semi join before
anything is written (a database would fail the first clashing batch),
then writes the rows in partitions of at most ``batch_size`` rows; a JDBC
target receives them with ``batchsize`` set the same way.  Copy by
position relabels the columns to the target's names in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.functions.scalar import ts_ntz
from tillbook.operators.mutations import by_position, check_no_duplicates
from tillbook.session import run_folder
from tillbook.sinks.tables import write_version
from tillbook.sources.large_csv import read_large_csv
from tillbook.sources.tables import read_table
from tillbook.streaming.common import path_exists

DEFAULT_BATCH_ROWS = 10_000


def load_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load one large CSV file into a new table, by column name."""
    return write_version(read_large_csv(spark, path, schema), "csv_load")


def batch_copy(source: DataFrame, path: str, keys, target: DataFrame | None = None,
               batch_size: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Append ``source`` to the Parquet table at ``path`` in files of at
    most ``batch_size`` rows, failing with the clashing key if a key repeats
    in the source or is already in ``target`` (by default, the table at
    ``path``).  Returns the table."""
    spark = source.sparkSession
    exists = path_exists(spark, path)
    if target is None and exists:
        target = spark.read.parquet(path)
    check_no_duplicates(source, target, keys)
    if source.isEmpty():
        return spark.read.parquet(path) if exists else spark.createDataFrame([], source.schema)
    # rebalancing leaves no partition empty, so no empty file is written
    (source.hint("rebalance").write.mode("append")
     .option("maxRecordsPerFile", batch_size).parquet(path))
    return spark.read.parquet(path)


def batch_copy_jdbc(source: DataFrame, url: str, table: str, keys,
                    target: DataFrame | None = None, batch_size: int = DEFAULT_BATCH_ROWS,
                    properties: dict | None = None) -> None:
    """The same copy into a JDBC table, ``batch_size`` rows per batch.
    Spark never sends an empty batch."""
    check_no_duplicates(source, target, keys)
    (source.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def copy_by_position(source: DataFrame, target_schema, path: str) -> DataFrame:
    """``INSERT INTO target SELECT * FROM source``: columns matched by
    position into the target's names and types, appended at ``path``."""
    aligned = by_position(source, target_schema)
    aligned.write.mode("append").parquet(path)
    return source.sparkSession.read.schema(target_schema).parquet(path)


# ---------------------------------------------------------------- jobs

def trade_batch_copy_job(spark: SparkSession, folder: str,
                         start: str = "2024-01-01", end: str = "2024-02-01") -> DataFrame:
    """Copy one month of marketplace trades into a new archive table."""
    trades = read_table(spark, folder, "store_local_trade")
    month = trades.filter((F.col("created") >= ts_ntz(start)) & (F.col("created") < ts_ntz(end)))
    archive = run_folder(spark, "store_local_trade_archive")
    return batch_copy(month, archive, "store_trade_id")


def table_copy_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the SKU table into a same-shaped table of a backup schema
    whose columns carry other names; return the copy under the source
    names."""
    skus = read_table(spark, folder, "pro_goods_sku")
    target = StructType([StructField("bak_" + f.name, f.dataType) for f in skus.schema.fields])
    copied = copy_by_position(skus, target, run_folder(spark, "pro_goods_sku_backup"))
    return copied.toDF(*skus.columns)


# ------------------------------------- expected results, as DuckDB SQL

TRADE_MONTH_COPY_SQL = """
SELECT * FROM store_local_trade
WHERE created >= TIMESTAMP '2024-01-01' AND created < TIMESTAMP '2024-02-01'
"""

TABLE_COPY_BY_POSITION_SQL = "SELECT * FROM pro_goods_sku"
