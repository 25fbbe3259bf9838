"""Export jobs: the marketplace cash-flow feed as CSV, trades per
shopper group, and workbook folders loaded into a table by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.mutations import align_by_name
from tillbook.plans.trades import marketplace_sales_feed
from tillbook.session import run_folder
from tillbook.sinks.exports import export_by_group, export_csv, read_csv_text, read_csv_typed
from tillbook.sinks.workbook import read_workbooks, typed_columns
from tillbook.sources.tables import read_table


def report_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cash-flow feed as CSV; return the export read back as text."""
    feed = marketplace_sales_feed(read_table(spark, folder, "store_local_trade"))
    path = export_csv(feed, run_folder(spark, "report_csv_export"), "marketplace_sales_feed")
    return read_csv_text(spark, path, feed.columns)


def group_export(spark: SparkSession, trades: DataFrame, groups: DataFrame,
                 folder: str) -> DataFrame:
    """Export trades per shopper group; return ``group_name`` plus the
    trade columns as read back from the files."""
    export_by_group(trades, groups, "easy_agent_id", folder)
    back = read_csv_typed(spark, folder, trades.schema)
    return back.select("group_name", *trades.columns)


def ingest_workbooks(spark: SparkSession, folder: str, schema, target: str) -> DataFrame:
    """Load every workbook under ``folder`` (first sheet, header row) into
    the table at ``target`` by column name; return the appended rows.

    Header names match target columns ignoring case; a header naming a
    column the target lacks fails the load, columns a workbook omits are
    NULL."""
    cells = read_workbooks(spark, folder)
    names = (cells.select(F.explode(F.map_keys("cells")).alias("name"))
             .select(F.lower("name").alias("name")).distinct())
    known = {f.name.lower() for f in schema.fields}
    unknown = names.filter(~F.col("name").isin(list(known))).limit(1).collect()
    if unknown:
        raise ValueError(f"workbook column not in the target: {unknown[0].name}")
    rows = typed_columns(cells, schema).drop("path", "record_no")
    aligned = align_by_name(rows, schema)
    aligned.write.mode("append").parquet(target)
    return spark.read.schema(schema).parquet(target)


TRADE_FEED_AS_TEXT_SQL = """
SELECT CAST(taobao_trade_total_fee AS VARCHAR) AS tradeFee, '订单成交' AS reason,
       taobao_trade_id AS tradeNo, '2' AS orderType,
       strftime(taobao_trade_payed_time, '%Y-%m-%d %H:%M:%S') AS payTime,
       CAST(guide_id AS VARCHAR) AS guide_id, guide_no, store_no,
       CAST(store_trade_id AS VARCHAR) AS trade_id, '1' AS tradeType,
       CAST(tmall_shop_id AS VARCHAR) AS tmall_shop_id,
       CAST(transport_amount AS VARCHAR) AS post_fee
FROM store_local_trade
WHERE status IN ('WAIT_SELLER_SEND_GOODS','WAIT_BUYER_CONFIRM_GOODS','TRADE_FINISHED',
                 'TRADE_CLOSED')
"""
