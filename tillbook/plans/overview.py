"""Merchant overview from staged queries.

The stage folder holds one query per stage, each file naming its stage
(``-- table_name: x``) before its body (``-- statment``).  Every stage
becomes a session view over the shop tables, and the overview joins them
onto the merchant stage.  Views are lazy, so Catalyst plans the stages and
the joins as one query and prunes what the overview does not use.  An empty stage body defines nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import fold_joins
from tillbook.plans.scripts import extract_stage
from tillbook.session import run_folder
from tillbook.sinks.workbook import write_workbooks
from tillbook.sources.tables import SHOP_TABLES, read_tables, register_views

# What the report shows of each merchant, and the totals that other stages
# add to it: stage column -> report label.
PROFILE = {
    "account_id": "商家账号", "my_terminal_code": "推广号", "associator_name": "商家名称",
    "province_name": "省", "city_name": "市", "district_name": "区", "first_order_time": "第一次订单时间",
}
TOTALS = {
    "om": {"total_member_count": "用户数", "today_member_count": "今日用户数"},
    "toa": {"terminal_count": "推广商家数"},
    "slo": {"yestoday_amount": "前一天交易金额", "today_amount": "今日交易金额", "today_order_count": "今日订单数",
            "order_amount": "交易总额", "order_count": "交易订总数"},
}


def _labelled(stage: DataFrame, labels: dict[str, str]) -> DataFrame:
    return stage.select("associator_id", *[F.col(c).alias(label) for c, label in labels.items()])


def merchant_overview(merchants: DataFrame, totals: dict[str, DataFrame]) -> DataFrame:
    """One labelled row per merchant with the totals of the stages in
    ``TOTALS``; a merchant that a stage does not know has NULL there."""
    return fold_joins(_labelled(merchants, PROFILE), [
        (_labelled(totals[stage], labels), "associator_id", "left") for stage, labels in TOTALS.items()])


def register_stages(spark: SparkSession, stages: DataFrame) -> list[str]:
    """Create one session view per ``(name, body)`` stage; returns the
    names.  The stage list is small control text, read on the driver."""
    names = []
    for row in stages.select("name", "body").toLocalIterator():
        body = (row.body or "").strip().rstrip(";")
        if not row.name or not body:
            continue
        spark.sql(body).createOrReplaceTempView(row.name)
        names.append(row.name)
    return names


def staged_query(spark: SparkSession, tables: dict[str, DataFrame], stages: DataFrame,
                 final_sql: str) -> DataFrame:
    """Expose ``tables`` and the stages as views, then run ``final_sql``."""
    register_views(tables)
    register_stages(spark, stages)
    return spark.sql(final_sql) if final_sql.strip() else None


def merchant_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the overview from the landing folder's stage files and
    export it as a workbook; returns the overview."""
    tables = read_tables(spark, folder, [t for t in SHOP_TABLES if t != "landing_file"])
    landing = read_tables(spark, folder, ["landing_file"])["landing_file"]
    stages = extract_stage(landing.filter(F.col("path").rlike(r"(^|/)sqls/[^/]+$")))
    register_views(tables)
    register_stages(spark, stages)
    overview = merchant_overview(spark.table("oa"), {stage: spark.table(stage) for stage in TOTALS})
    path = run_folder(spark, "merchant_overview")
    overview.write.parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_workbooks(written, path + "/workbook", "merchant_overview").collect()
    return written
