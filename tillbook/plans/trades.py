"""Marketplace and own-store trade reports.

Shoppers (``easy_agent``) place marketplace trades (``store_local_trade``)
in shops (``tmall_shop_id``).  The reports are decorrelated forms of the
per-row subqueries a database view would use: each child table is
aggregated once per key and left-joined, so no child is scanned twice and
a hot shopper is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.scalar import date_lit, format_ts
from tillbook.operators.mutations import set_constants
from tillbook.operators.relational import (child_counts, latest_per_key, not_in_filter,
                                           pair_label, scalar_lookup)
from tillbook.sinks.tables import write_version
from tillbook.sources.tables import read_table

# Statuses of a paid marketplace trade, spelled exactly as stored.
PAID = ("WAIT_SELLER_SEND_GOODS", "WAIT_BUYER_CONFIRM_GOODS", "TRADE_FINISHED")
# Paid statuses plus closed trades: the ones that enter cash-flow feeds.
PAID_OR_CLOSED = PAID + ("TRADE_CLOSED",)

# Texts of the cash-flow feed's reason column: a sale, a refund.
REASON_SALE = "订单成交"
REASON_REFUND = "订单退款"

# Days reported when a shopper has no paid trade.
NO_TRADE_DAYS = 9999


def paid_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("status").isin(list(PAID)))


def latest_paid_trade(trades: DataFrame) -> DataFrame:
    """Each shopper's most recent paid trade as a whole row (greatest
    ``created``, ties to the greatest ``store_trade_id``)."""
    paid = paid_trades(trades).filter(F.col("easy_agent_id").isNotNull())
    return latest_per_key(paid, "easy_agent_id", ["created", "store_trade_id"]) \
        .select(*trades.columns)


def marketplace_sales_feed(trades: DataFrame) -> DataFrame:
    """Cash-flow rows of paid or closed marketplace trades."""
    return (trades.filter(F.col("status").isin(list(PAID_OR_CLOSED)))
            .select(F.col("taobao_trade_total_fee").alias("tradeFee"),
                    F.lit(REASON_SALE).alias("reason"),
                    F.col("taobao_trade_id").alias("tradeNo"),
                    F.lit("2").alias("orderType"),
                    format_ts("taobao_trade_payed_time").alias("payTime"),
                    "guide_id", "guide_no", "store_no",
                    F.col("store_trade_id").alias("trade_id"),
                    F.lit("1").alias("tradeType"),
                    "tmall_shop_id",
                    F.col("transport_amount").alias("post_fee")))


def shopper_rfm(agents: DataFrame, trades: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and spend of paid trades per shopper."""
    paid = paid_trades(trades).filter(F.col("easy_agent_id").isNotNull())
    per = paid.groupBy("easy_agent_id").agg(
        F.count(F.lit(1)).alias("order_num"),
        F.round(F.sum("taobao_trade_total_fee"), 2).alias("fee"),
        F.max("created").alias("last_created"))
    days = F.datediff(date_lit(as_of), F.to_date("last_created"))
    out = agents.select("easy_agent_id", "guide_no", "vip_status") \
        .join(per, "easy_agent_id", "left")
    recency = F.coalesce(days, F.lit(NO_TRADE_DAYS)).cast("int")
    return out.select(
        "easy_agent_id", "guide_no", "vip_status",
        F.coalesce("order_num", F.lit(0)).cast("bigint").alias("order_num"),
        F.coalesce("fee", F.lit(0)).cast("decimal(28,2)").alias("cousume_money"),
        recency.alias("no_order_day"), recency.alias("has_order_day"))


def shop_scorecard(trades: DataFrame, agents: DataFrame) -> DataFrame:
    """Per shop: paid-trade count and rounded fee, shopper counts.

    One scan per table: trades are aggregated per shop in one pass, and
    each shopper row is exploded into its two roles (member of a shop,
    bound to a shop app) and aggregated once; the two aggregates are then
    joined.  Shops appear if they have trades or shoppers."""
    paid = F.col("status").isin(list(PAID))
    per_trade_shop = (trades.groupBy("tmall_shop_id")
                      .agg(F.count_if(paid).alias("local_order_num"),
                           F.round(F.sum(F.when(paid, F.col("taobao_trade_total_fee"))), 2)
                           .alias("local_order_fee")))
    roles = agents.select(F.explode(F.array(
        F.struct(F.col("tmall_shop_id").alias("shop"), F.lit(1).alias("member"),
                 F.lit(0).alias("app")),
        F.struct(F.col("app_tmall_shop_id").alias("shop"), F.lit(0).alias("member"),
                 F.lit(1).alias("app")))).alias("r")).select("r.*")
    per_agent_shop = (roles.filter(F.col("shop").isNotNull()).groupBy("shop")
                      .agg(F.sum("member").alias("agent_count"),
                           F.sum("app").alias("app_agent_count"))
                      .withColumnRenamed("shop", "tmall_shop_id"))
    joined = per_trade_shop.join(per_agent_shop, "tmall_shop_id", "full_outer")
    present = F.col("local_order_num").isNotNull() | (F.col("agent_count") > 0)
    return (joined.filter(F.col("tmall_shop_id").isNotNull() & present)
            .select("tmall_shop_id",
                    F.coalesce("local_order_num", F.lit(0)).cast("bigint").alias("local_order_num"),
                    F.coalesce("local_order_fee", F.lit(0)).cast("decimal(28,2)")
                    .alias("local_order_fee"),
                    F.coalesce("agent_count", F.lit(0)).cast("bigint").alias("agent_count"),
                    F.coalesce("app_agent_count", F.lit(0)).cast("bigint").alias("app_agent_count")))


def preferred_accounts(agents: DataFrame) -> DataFrame:
    """Bound shoppers, plus unbound ones whose phone no bound shopper
    uses, under SQL ``NOT IN`` semantics; distinct rows."""
    bound = agents.filter(F.col("app_tmall_shop_id") > 0)
    unbound = agents.filter(F.col("app_tmall_shop_id") == 0)
    kept = not_in_filter(unbound, "phone", bound, "phone")
    return bound.unionByName(kept).distinct()


def reset_for_test_env(agents: DataFrame) -> DataFrame:
    """Shop bindings and phones overwritten with fixed test values."""
    return set_constants(agents, {"tmall_shop_id": 1, "app_tmall_shop_id": 0, "phone": None})


def trade_net_of_refunds(trades: DataFrame, refunds: DataFrame) -> DataFrame:
    """Value of each finished trade after approved refunds.

    ``trades``: ``trade_id, agent_id, trade_no, fee, post_fee, pay_time,
    status, online_trade_type``; finished own-store trades have status 6
    and online type ``'0'``.  ``refunds``: ``trade_id, back_money,
    back_logistics_money, status``; status 1 is approved.  A refund with a
    NULL amount adds nothing, not even its postage.
    """
    approved = (refunds.filter(F.col("status") == 1)
                .groupBy("trade_id").agg(F.sum(
                    F.col("back_money") + F.coalesce("back_logistics_money", F.lit(0)))
                    .alias("refunded")))
    finished = trades.filter((F.col("status") == 6) & (F.col("online_trade_type") == "0"))
    joined = finished.join(approved, "trade_id", "left")
    total = (F.col("fee") + F.coalesce("post_fee", F.lit(0))
             - F.coalesce("refunded", F.lit(0)))
    return joined.select(F.col("trade_id").alias("tradeId"),
                         F.col("agent_id").alias("agentId"),
                         F.col("trade_no").alias("tradeNo"),
                         total.cast("decimal(10,2)").alias("totalFee"),
                         F.col("pay_time").alias("payTime"),
                         F.lit("1").alias("tradeType"))


def normalized_trades(trades: DataFrame) -> DataFrame:
    """Own-store trades with defaults applied and unwanted points trades
    removed: a trade stays if its points flag is 0 or NULL, or positive
    with a status other than 1.  Refund and points flag default to 0 and
    the undiscounted fee to the trade fee; constant ``trade_type = '1'``
    and ``commission_freeze_day = 0`` are added."""
    flag = F.col("is_integral_trade")
    keep = (flag == 0) | flag.isNull() | ((flag > 0) & (F.col("status") != 1))
    return trades.filter(keep).select(
        F.lit("1").alias("trade_type"), "*").withColumns({
            "refund_fee": F.coalesce("total_back_money", F.lit(0).cast("decimal(18,2)")),
            "unsale_trade_fee": F.coalesce("unsale_trade_fee", "trade_fee"),
            "is_integral_trade": F.coalesce(flag, F.lit(0)),
            "commission_freeze_day": F.lit(0)}).drop("total_back_money")


# ---------------------------------------------------------------- jobs

def latest_trade_per_shopper_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_paid_trade(read_table(spark, folder, "store_local_trade"))


def marketplace_sales_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return marketplace_sales_feed(read_table(spark, folder, "store_local_trade"))


def shopper_rfm_job(spark: SparkSession, folder: str, as_of: str = "2024-04-01") -> DataFrame:
    return shopper_rfm(read_table(spark, folder, "easy_agent"),
                       read_table(spark, folder, "store_local_trade"), as_of)


def shop_trade_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return shop_scorecard(read_table(spark, folder, "store_local_trade"),
                          read_table(spark, folder, "easy_agent"))


def preferred_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return preferred_accounts(read_table(spark, folder, "easy_agent"))


def reset_test_env_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reset shopper table as a new version; return it."""
    return write_version(reset_for_test_env(read_table(spark, folder, "easy_agent")),
                         "easy_agent_test_env")


# ------------------------------------- expected results, as DuckDB SQL

LATEST_PAID_TRADE_PER_SHOPPER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY easy_agent_id
                               ORDER BY created DESC, store_trade_id DESC) AS rn
  FROM store_local_trade
  WHERE easy_agent_id IS NOT NULL
    AND status IN ('WAIT_SELLER_SEND_GOODS','WAIT_BUYER_CONFIRM_GOODS','TRADE_FINISHED'))
WHERE rn = 1
"""

MARKETPLACE_SALES_FEED_SQL = """
SELECT taobao_trade_total_fee AS tradeFee, '订单成交' AS reason, taobao_trade_id AS tradeNo,
       '2' AS orderType, strftime(taobao_trade_payed_time, '%Y-%m-%d %H:%M:%S') AS payTime,
       guide_id, guide_no, store_no, store_trade_id AS trade_id, '1' AS tradeType,
       tmall_shop_id, transport_amount AS post_fee
FROM store_local_trade
WHERE status IN ('WAIT_SELLER_SEND_GOODS','WAIT_BUYER_CONFIRM_GOODS','TRADE_FINISHED',
                 'TRADE_CLOSED')
"""

SHOPPER_RFM_SQL = """
WITH paid AS (
  SELECT easy_agent_id, COUNT(*) AS n, ROUND(SUM(taobao_trade_total_fee), 2) AS fee,
         MAX(created) AS last_created
  FROM store_local_trade
  WHERE easy_agent_id IS NOT NULL
    AND status IN ('WAIT_SELLER_SEND_GOODS','WAIT_BUYER_CONFIRM_GOODS','TRADE_FINISHED')
  GROUP BY easy_agent_id)
SELECT a.easy_agent_id, a.guide_no, a.vip_status,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS order_num,
       CAST(COALESCE(p.fee, 0) AS DECIMAL(28,2)) AS cousume_money,
       CAST(COALESCE(DATE '2024-04-01' - CAST(p.last_created AS DATE), 9999) AS INTEGER)
         AS no_order_day,
       CAST(COALESCE(DATE '2024-04-01' - CAST(p.last_created AS DATE), 9999) AS INTEGER)
         AS has_order_day
FROM easy_agent a LEFT JOIN paid p USING (easy_agent_id)
"""

SHOP_TRADE_SCORECARD_SQL = """
WITH shops AS (
  SELECT tmall_shop_id FROM store_local_trade WHERE tmall_shop_id IS NOT NULL
  UNION SELECT tmall_shop_id FROM easy_agent WHERE tmall_shop_id IS NOT NULL),
paid AS (
  SELECT tmall_shop_id, COUNT(*) AS n, ROUND(SUM(taobao_trade_total_fee), 2) AS fee
  FROM store_local_trade
  WHERE status IN ('WAIT_SELLER_SEND_GOODS','WAIT_BUYER_CONFIRM_GOODS','TRADE_FINISHED')
  GROUP BY tmall_shop_id),
ag AS (SELECT tmall_shop_id, COUNT(*) AS n FROM easy_agent GROUP BY tmall_shop_id),
app AS (SELECT app_tmall_shop_id AS tmall_shop_id, COUNT(*) AS n FROM easy_agent
        WHERE app_tmall_shop_id IS NOT NULL GROUP BY app_tmall_shop_id)
SELECT s.tmall_shop_id,
       CAST(COALESCE(paid.n, 0) AS BIGINT) AS local_order_num,
       CAST(COALESCE(paid.fee, 0) AS DECIMAL(28,2)) AS local_order_fee,
       CAST(COALESCE(ag.n, 0) AS BIGINT) AS agent_count,
       CAST(COALESCE(app.n, 0) AS BIGINT) AS app_agent_count
FROM shops s LEFT JOIN paid USING (tmall_shop_id) LEFT JOIN ag USING (tmall_shop_id)
LEFT JOIN app USING (tmall_shop_id)
"""

PREFERRED_ACCOUNTS_SQL = """
SELECT * FROM easy_agent WHERE app_tmall_shop_id > 0
UNION
SELECT * FROM easy_agent a WHERE a.app_tmall_shop_id = 0
  AND NOT (a.phone IN (SELECT t.phone FROM easy_agent t WHERE t.app_tmall_shop_id > 0))
"""

TEST_ENV_RESET_SQL = """
SELECT easy_agent_id, nick, CAST(NULL AS VARCHAR) AS phone, CAST(0 AS BIGINT) AS app_tmall_shop_id,
       CAST(1 AS BIGINT) AS tmall_shop_id, guide_no, vip_status, created
FROM easy_agent
"""


def _as_col(value) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _feed(df: DataFrame, fee, reason: str, trade_no, order_type: str, pay_time, guide_id,
          guide_no, store_no, trade_id, trade_type: str, shop, post_fee) -> DataFrame:
    """One branch of the cash-flow feed in its common column layout;
    column arguments are names or Column expressions."""
    return df.select(_as_col(fee).alias("tradeFee"), F.lit(reason).alias("reason"),
                     _as_col(trade_no).alias("tradeNo"), F.lit(order_type).alias("orderType"),
                     format_ts(pay_time).alias("payTime"), _as_col(guide_id).alias("guide_id"),
                     _as_col(guide_no).alias("guide_no"), _as_col(store_no).alias("store_no"),
                     _as_col(trade_id).alias("trade_id"), F.lit(trade_type).alias("tradeType"),
                     _as_col(shop).alias("tmall_shop_id"), _as_col(post_fee).alias("post_fee"))


def cash_flow_ledger(local_trades: DataFrame, self_trades: DataFrame | None = None,
                     self_refunds: DataFrame | None = None,
                     local_orders: DataFrame | None = None) -> DataFrame:
    """Sales and refunds of the own-store and marketplace channels in one
    feed, tagged ``(orderType, tradeType)``: (1,1) own-store trades with
    status 2-9 and a pay time; (1,2) their approved refunds (status 1);
    (2,1) paid or closed marketplace trades; (2,2) marketplace lines
    refunded with ``SUCCESS``, whose postage is 0 once the line was
    confirmed or finished and the trade's postage otherwise.  Refunds
    stay positive and keep their row even without a matching trade.
    Branches whose input is not given are left out."""
    parts = []
    if self_trades is not None:
        sold = self_trades.filter(F.col("status").between(2, 9) & F.col("pay_time").isNotNull())
        parts.append(_feed(sold, "trade_fee", REASON_SALE, "trade_no", "1", "pay_time",
                           "guide_id", "guide_no", "store_no", "trade_id", "1",
                           "tmall_shop_id", "post_fee"))
        if self_refunds is not None:
            t = self_trades.select(*[F.col(c).alias("t_" + c) for c in (
                "trade_id", "guide_id", "guide_no", "store_no", "tmall_shop_id")])
            refunds = (self_refunds.filter(F.col("status") == 1)
                       .join(t, F.col("trade_id") == F.col("t_trade_id"), "left"))
            parts.append(_feed(refunds, "back_money", REASON_REFUND, "trade_no", "1",
                               "confirm_time", "t_guide_id", "t_guide_no", "t_store_no",
                               "t_trade_id", "2", "t_tmall_shop_id", "back_logistics_money"))
    parts.append(marketplace_sales_feed(local_trades))
    if local_orders is not None:
        t = local_trades.select(*[F.col(c).alias("t_" + c) for c in (
            "store_trade_id", "taobao_trade_id", "guide_id", "guide_no", "store_no",
            "tmall_shop_id", "transport_amount")])
        refunded = (local_orders.filter(F.col("refund_status") == "SUCCESS")
                    .join(t, F.col("store_trade_id") == F.col("t_store_trade_id"), "left"))
        confirmed = F.col("status").isin("WAIT_BUYER_CONFIRM_GOODS", "TRADE_FINISHED")
        post = F.when(confirmed, F.lit(0).cast("decimal(18,2)")).otherwise(F.col("t_transport_amount"))
        parts.append(_feed(refunded, "order_fee", REASON_REFUND, "t_taobao_trade_id", "2",
                           "refund_date", "t_guide_id", "t_guide_no", "t_store_no",
                           "t_store_trade_id", "2", "t_tmall_shop_id", post))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def commission_ledger(trades: DataFrame, orders: DataFrame, details: DataFrame,
                      income: DataFrame) -> DataFrame:
    """Guide commission ledger in three branches: (a) per paid or closed
    marketplace trade, the rounded commission over its details of a type
    other than 3, ``commission_status`` 1 when finished; (b) per order
    line refunded with ``SUCCESS``, the same sum negated and dated at the
    refund; (c) posted income rows as they are, ``order_type = '2'``.
    Trades or lines without a qualifying detail give no row."""
    counted = details.filter(F.col("type") != 3)
    per_trade = counted.groupBy("store_trade_id").agg(
        F.round(F.coalesce(F.sum("commission"), F.lit(0)), 2).alias("amount"))
    paid = (trades.filter(F.col("status").isin(list(PAID_OR_CLOSED)))
            .join(per_trade, "store_trade_id", "inner")
            .select(F.col("store_trade_id").alias("trade_id"), "guide_id", "guide_no",
                    F.lit("1").alias("order_type"), F.lit("0").alias("type"),
                    F.lit("").alias("order_id"), F.col("taobao_trade_payed_time").alias("created"),
                    F.lit(0).cast("bigint").alias("back_money_id"),
                    F.when(F.col("status") == "TRADE_FINISHED", 1).otherwise(0)
                    .alias("commission_status"), "amount"))
    per_line = counted.groupBy("store_order_id").agg(
        F.round(F.coalesce(F.sum("commission"), F.lit(0)), 2).alias("amount"))
    t = trades.select("store_trade_id", "guide_id", "guide_no")
    reversed_ = (orders.filter(F.col("refund_status") == "SUCCESS")
                 .join(t, "store_trade_id", "left").join(per_line, "store_order_id", "inner")
                 .select(F.col("store_trade_id").alias("trade_id"), "guide_id", "guide_no",
                         F.lit("1").alias("order_type"), F.lit("1").alias("type"),
                         F.col("store_order_id").cast("string").alias("order_id"),
                         F.col("refund_date").alias("created"),
                         F.lit(0).cast("bigint").alias("back_money_id"),
                         F.lit(0).alias("commission_status"), (-F.col("amount")).alias("amount")))
    posted = income.select("trade_id", "guide_id", "guide_no", F.lit("2").alias("order_type"),
                           F.col("type").cast("string").alias("type"),
                           F.col("order_id").cast("string").alias("order_id"), "created",
                           F.col("back_money_id").cast("bigint").alias("back_money_id"),
                           F.col("status").alias("commission_status"), "amount")
    money = "decimal(28,2)"
    return (paid.withColumn("amount", F.col("amount").cast(money))
            .unionByName(reversed_.withColumn("amount", F.col("amount").cast(money)))
            .unionByName(posted.withColumn("amount", F.col("amount").cast(money))))


def shop_list_report(shops: DataFrame, info: DataFrame, item_types: DataFrame,
                     area: DataFrame, channels: dict[str, DataFrame],
                     agents: DataFrame, bee_agents: DataFrame, items: DataFrame,
                     wiki: DataFrame) -> DataFrame:
    """The full shop list: each shop left-joined to its info row, with
    its category label (``shop item name--referrer item name`` from the
    two-column type key, an error if the key is ambiguous), its
    ``province--city`` label, count and rounded fee of paid trades for
    each channel in ``channels`` (``{prefix: trades}``), and counts of
    grouped agents, second-channel agents, live items and live wiki
    entries.  Every child is aggregated once and left-joined; counts and
    fees are 0 for shops without children."""
    out = shops.join(info.select("tmall_shop_id", F.col("name").alias("name")),
                     "tmall_shop_id", "left")
    out = scalar_lookup(out, item_types,
                        {"tmall_shop_item_type": "tmall_shop_item_type",
                         "referrer_item_type": "referrer_item_type"},
                        F.concat("tmall_shop_item_name", F.lit("--"), "referrer_item_name"),
                        "tmallShopItemType")
    out = pair_label(out, area, "province", "city", "area_id", "name", "location")
    for prefix, trades in channels.items():
        out = child_counts(out, paid_trades(trades), "tmall_shop_id", "tmall_shop_id", {
            f"{prefix}OrderNum": F.count(F.lit(1)),
            f"{prefix}OrderFee": F.round(F.sum("taobao_trade_total_fee"), 2)},
            zero_fill=[f"{prefix}OrderNum", f"{prefix}OrderFee"])
    children = {
        "agentCount": agents.filter(F.col("group_code_id") > 0),
        "beeAgentNum": bee_agents,
        "itemLicenseCount": items.filter((F.col("deleted") == 0) & (F.col("enabled") == 1)),
        "wikiCount": wiki.filter(F.col("is_delete") == 0),
    }
    for name, child in children.items():
        out = child_counts(out, child, "tmall_shop_id", "tmall_shop_id",
                           {name: F.count(F.lit(1))}, zero_fill=[name])
    return out.withColumn("sessionKeyExpiredTime", format_ts("session_key_expired_time"))
