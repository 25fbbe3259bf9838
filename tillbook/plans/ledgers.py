"""Ledgers over both sales channels: cash and guide commissions.

The own store keeps trades and refunds in tables of their own; the marketplace
keeps refunds and commission details on the lines of its trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.trades import PAID_OR_CLOSED, cash_flow_ledger, commission_ledger, normalized_trades
from tillbook.sources.tables import read_table, read_tables

MONEY = "decimal(28,2)"
NOT_COMMISSION = 3   # type of a line's details that guides earn nothing from


def commission_details(lines: DataFrame) -> DataFrame:
    """``store_trade_id, store_order_id, type, commission`` of each detail."""
    return lines.select("store_trade_id", "store_order_id", F.inline("trade_detail"))


def shop_daily_cash(self_trades: DataFrame, self_refunds: DataFrame, local_trades: DataFrame,
                    local_lines: DataFrame) -> DataFrame:
    """Number, fees and postage of sales and refunds per shop, channel
    (``'1'`` own store, ``'2'`` marketplace) and day.

    Refunds count for the shop of their trade and stay positive.  Unknown
    shops and times form groups of their own; unknown amounts count as 0.
    """
    def entries(df: DataFrame, channel: str, refund: bool, time: str, fee: str, post: Column) -> DataFrame:
        return df.select("tmall_shop_id", F.lit(channel).alias("orderType"), F.to_date(time).alias("day"),
                         F.lit(refund).alias("refund"), F.col(fee).alias("fee"), post.alias("post"))

    delivered = F.col("status").isin("WAIT_BUYER_CONFIRM_GOODS", "TRADE_FINISHED")
    own_shops = self_trades.select("trade_id", "tmall_shop_id")
    market_shops = local_trades.select("store_trade_id", "tmall_shop_id", "transport_amount")
    booked = entries(self_trades.filter(F.col("status").between(2, 9) & F.col("pay_time").isNotNull()),
                     "1", False, "pay_time", "trade_fee", F.col("post_fee")).unionByName(
        entries(self_refunds.filter("status = 1").join(own_shops, "trade_id", "left"),
                "1", True, "confirm_time", "back_money", F.col("back_logistics_money"))).unionByName(
        entries(local_trades.filter(F.col("status").isin(*PAID_OR_CLOSED)),
                "2", False, "taobao_trade_payed_time", "taobao_trade_total_fee", F.col("transport_amount"))).unionByName(
        entries(local_lines.filter("refund_status = 'SUCCESS'").join(market_shops, "store_trade_id", "left"),
                "2", True, "refund_date", "order_fee", F.when(~delivered, F.col("transport_amount"))))

    def total(column: str, refund: bool) -> Column:
        rows = F.col(column).isNotNull() & (F.col("refund") == refund)
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0)).cast(MONEY)

    return booked.groupBy("tmall_shop_id", "orderType", "day").agg(
        F.count_if(~F.col("refund")).alias("sale_num"), total("fee", False).alias("sale_fee"),
        total("post", False).alias("sale_post"), F.count_if("refund").alias("refund_num"),
        total("fee", True).alias("refund_fee"), total("post", True).alias("refund_post"))


def guide_monthly_statement(trades: DataFrame, lines: DataFrame, income: DataFrame) -> DataFrame:
    """What each guide earned by month: commissions of finished and of open
    trades, reversals of refunded lines, posted income, and their balance.

    A trade's commission is rounded once, over all its lines.  Trades and lines
    without a commission detail give no entry.  Unknown guides and dates form
    groups of their own.
    """
    counted = F.filter("trade_detail", lambda d: d["type"] != NOT_COMMISSION)
    earned = F.aggregate(counted, F.lit(0).cast("decimal(38,4)"),
                         lambda total, d: (total + F.coalesce(d["commission"], F.lit(0))).cast("decimal(38,4)"))
    lines = lines.filter(F.size(counted) > 0).withColumn("earned", earned)
    per_trade = lines.groupBy("store_trade_id").agg(F.sum("earned").alias("earned"))

    def entries(df: DataFrame, kind: Column, time: str, amount: Column) -> DataFrame:
        return df.select("guide_id", F.trunc(F.to_date(time), "month").alias("month"), kind.alias("kind"),
                         amount.cast(MONEY).alias("amount"))

    kind = F.when(F.col("status") == "TRADE_FINISHED", "finished").otherwise("open")
    booked = entries(trades.filter(F.col("status").isin(*PAID_OR_CLOSED)).join(per_trade, "store_trade_id"),
                     kind, "taobao_trade_payed_time", F.round("earned", 2)).unionByName(
        entries(lines.filter("refund_status = 'SUCCESS'").join(trades.select("store_trade_id", "guide_id"), "store_trade_id", "left"),
                F.lit("reversed"), "refund_date", -F.round("earned", 2))).unionByName(
        entries(income, F.lit("posted"), "created", F.coalesce("amount", F.lit(0))))
    kinds = ("finished", "open", "reversed", "posted")
    return booked.groupBy("guide_id", "month").agg(
        F.count("*").alias("entry_num"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0)).cast(MONEY).alias(k) for k in kinds],
        F.sum("amount").cast(MONEY).alias("balance"))


# ---------------------------------------------------------------- jobs

def normalized_trades_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_trades(read_table(spark, folder, "store_self_trade"))


def cash_flow_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("store_local_trade", "store_self_trade", "store_self_back_money", "store_local_order"))
    return cash_flow_ledger(*tables.values())


def commission_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "store_local_order")
    return commission_ledger(read_table(spark, folder, "store_local_trade"), lines, commission_details(lines),
                             read_table(spark, folder, "finance_account_guide_income"))


def shop_daily_cash_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("store_self_trade", "store_self_back_money", "store_local_trade", "store_local_order"))
    return shop_daily_cash(*tables.values())


def guide_monthly_statement_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, ("store_local_trade", "store_local_order", "finance_account_guide_income"))
    return guide_monthly_statement(*tables.values())


# ------------------------------------- expected results, as DuckDB SQL

NORMALIZED_TRADES_SQL = """
SELECT '1' AS trade_type, * EXCLUDE (total_back_money) REPLACE (
         COALESCE(unsale_trade_fee, trade_fee) AS unsale_trade_fee, COALESCE(is_integral_trade, 0) AS is_integral_trade),
       COALESCE(total_back_money, 0) AS refund_fee, 0 AS commission_freeze_day
FROM store_self_trade
WHERE is_integral_trade = 0 OR is_integral_trade IS NULL OR (is_integral_trade > 0 AND status <> 1)
"""

_PAID_OR_CLOSED = "('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED', 'TRADE_CLOSED')"

CASH_FLOW_LEDGER_SQL = f"""
SELECT trade_fee AS tradeFee, '订单成交' AS reason, trade_no AS tradeNo, '1' AS orderType,
       strftime(pay_time, '%Y-%m-%d %H:%M:%S') AS payTime, guide_id, guide_no, store_no, trade_id, '1' AS tradeType,
       tmall_shop_id, post_fee
FROM store_self_trade WHERE status BETWEEN 2 AND 9 AND pay_time IS NOT NULL
UNION ALL
SELECT r.back_money, '订单退款', r.trade_no, '1', strftime(r.confirm_time, '%Y-%m-%d %H:%M:%S'), t.guide_id, t.guide_no,
       t.store_no, t.trade_id, '2', t.tmall_shop_id, r.back_logistics_money
FROM store_self_back_money r LEFT JOIN store_self_trade t ON t.trade_id = r.trade_id WHERE r.status = 1
UNION ALL
SELECT taobao_trade_total_fee, '订单成交', taobao_trade_id, '2', strftime(taobao_trade_payed_time, '%Y-%m-%d %H:%M:%S'),
       guide_id, guide_no, store_no, store_trade_id, '1', tmall_shop_id, transport_amount
FROM store_local_trade WHERE status IN {_PAID_OR_CLOSED}
UNION ALL
SELECT l.order_fee, '订单退款', t.taobao_trade_id, '2', strftime(l.refund_date, '%Y-%m-%d %H:%M:%S'), t.guide_id, t.guide_no,
       t.store_no, t.store_trade_id, '2', t.tmall_shop_id,
       CASE WHEN l.status IN ('WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED') THEN 0 ELSE t.transport_amount END
FROM store_local_order l LEFT JOIN store_local_trade t ON t.store_trade_id = l.store_trade_id
WHERE l.refund_status = 'SUCCESS'
"""

_COMMISSIONS = f"""
WITH d AS (SELECT store_trade_id, store_order_id, unnest(trade_detail, recursive := true) FROM store_local_order),
per_trade AS (SELECT store_trade_id, CAST(ROUND(COALESCE(SUM(commission), 0), 2) AS DECIMAL(28,2)) AS amount
              FROM d WHERE type <> {NOT_COMMISSION} GROUP BY 1),
per_line AS (SELECT store_order_id, CAST(ROUND(COALESCE(SUM(commission), 0), 2) AS DECIMAL(28,2)) AS amount
             FROM d WHERE type <> {NOT_COMMISSION} GROUP BY 1)"""

COMMISSION_LEDGER_SQL = f"""{_COMMISSIONS}
SELECT t.store_trade_id AS trade_id, t.guide_id, t.guide_no, '1' AS order_type, '0' AS type, '' AS order_id,
       t.taobao_trade_payed_time AS created, CAST(0 AS BIGINT) AS back_money_id,
       CASE WHEN t.status = 'TRADE_FINISHED' THEN 1 ELSE 0 END AS commission_status, p.amount
FROM store_local_trade t JOIN per_trade p USING (store_trade_id) WHERE t.status IN {_PAID_OR_CLOSED}
UNION ALL
SELECT l.store_trade_id, t.guide_id, t.guide_no, '1', '1', CAST(l.store_order_id AS VARCHAR), l.refund_date, 0, 0, -p.amount
FROM store_local_order l LEFT JOIN store_local_trade t USING (store_trade_id) JOIN per_line p USING (store_order_id)
WHERE l.refund_status = 'SUCCESS'
UNION ALL
SELECT trade_id, guide_id, guide_no, '2', type, order_id, created, back_money_id, status, amount
FROM finance_account_guide_income
"""

SHOP_DAILY_CASH_SQL = f"""
SELECT tmall_shop_id, orderType, CAST(payTime AS DATE) AS day,
       COUNT(*) FILTER (tradeType = '1') AS sale_num,
       CAST(COALESCE(SUM(tradeFee) FILTER (tradeType = '1'), 0) AS DECIMAL(28,2)) AS sale_fee,
       CAST(COALESCE(SUM(post_fee) FILTER (tradeType = '1'), 0) AS DECIMAL(28,2)) AS sale_post,
       COUNT(*) FILTER (tradeType = '2') AS refund_num,
       CAST(COALESCE(SUM(tradeFee) FILTER (tradeType = '2'), 0) AS DECIMAL(28,2)) AS refund_fee,
       CAST(COALESCE(SUM(post_fee) FILTER (tradeType = '2'), 0) AS DECIMAL(28,2)) AS refund_post
FROM ({CASH_FLOW_LEDGER_SQL}) GROUP BY 1, 2, 3
"""

GUIDE_MONTHLY_STATEMENT_SQL = f"""
SELECT guide_id, CAST(date_trunc('month', created) AS DATE) AS month, COUNT(*) AS entry_num,
       CAST(COALESCE(SUM(amount) FILTER (order_type = '1' AND type = '0' AND commission_status = 1), 0) AS DECIMAL(28,2)) AS finished,
       CAST(COALESCE(SUM(amount) FILTER (order_type = '1' AND type = '0' AND commission_status = 0), 0) AS DECIMAL(28,2)) AS open,
       CAST(COALESCE(SUM(amount) FILTER (order_type = '1' AND type = '1'), 0) AS DECIMAL(28,2)) AS reversed,
       CAST(COALESCE(SUM(amount) FILTER (order_type = '2'), 0) AS DECIMAL(28,2)) AS posted,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS balance
FROM ({COMMISSION_LEDGER_SQL}) GROUP BY 1, 2
"""
