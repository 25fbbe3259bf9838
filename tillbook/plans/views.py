"""Publishing the reporting queries as named, reusable views.

Each report becomes a session view (``createOrReplaceTempView``) or,
with ``global_views``, a view in the ``global_temp`` database that other
sessions of the same application can query.  Views are plans, not data:
querying one re-runs its report over the current tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.trades import (latest_paid_trade, marketplace_sales_feed,
                                   preferred_accounts, shop_scorecard, shopper_rfm)
from tillbook.sources.tables import read_table


def report_views(agents: DataFrame, trades: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """The reporting queries over shoppers and marketplace trades, by view name."""
    return {
        "easy_agent_view": preferred_accounts(agents),
        "store_guide_group_condition": shopper_rfm(agents, trades, as_of),
        "store_trade_online": marketplace_sales_feed(trades),
        "latest_paid_trade": latest_paid_trade(trades),
        "web_tmallshoplist": shop_scorecard(trades, agents),
    }


def publish_views(spark: SparkSession, views: dict[str, DataFrame],
                  global_views: bool = False) -> DataFrame:
    """Publish ``views``; returns ``view_name, database, column_count,
    row_count`` of each, counted in one job."""
    for name, df in views.items():
        (df.createOrReplaceGlobalTempView if global_views else df.createOrReplaceTempView)(name)
    database = spark.conf.get("spark.sql.globalTempDatabase") if global_views else ""
    prefix = f"{database}." if global_views else ""
    parts = [spark.table(prefix + name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("view_name"), F.lit(database).alias("database"),
                     F.lit(len(df.columns)).alias("column_count"), "row_count")
             for name, df in views.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def publish_report_views_job(spark: SparkSession, folder: str,
                             as_of: str = "2024-04-01") -> DataFrame:
    views = report_views(read_table(spark, folder, "easy_agent"),
                         read_table(spark, folder, "store_local_trade"), as_of)
    return publish_views(spark, views)
