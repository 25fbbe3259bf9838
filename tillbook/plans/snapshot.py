"""Daily merchant snapshot and its backfill.

One row per merchant and day with order, inactivity, settlement,
subsidy, profit and referral measures.  A whole date range is one plan:

* a day spine, one row per merchant and day from its creation day on
  (``explode(sequence(...))``), which already holds the inactivity;
* each fact table aggregated once per ``(merchant, day)`` and left-joined
  onto the spine (map-side partial aggregation absorbs hot merchants);
* inactivity, the latest payment among orders *created* up to the day,
  as a running maximum over the days with new orders only, starting from the
  history that precedes the range.  Each such day begins a run of days that the
  spine lays out, so the wide rows need no window and no shuffle of their own.

The backfill writes a table partitioned by ``date_date``, replaces only
the days it computes (dynamic partition overwrite) and, when resuming,
skips days already present.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.scalar import date_lit
from tillbook.operators.relational import fill_nulls, fold_joins, latest_per_key, status_sum
from tillbook.session import run_folder
from tillbook.sources.tables import read_table

# Order statuses counted as valid sales (paid, shipped, finished).
VALID_ORDER_STATUSES = (1, 3, 4)
# Settlement-line states per measure, by sheet type.
COST_SURPLUS, COST_SETTLED = (1, 3, 4), (5,)
SUBSIDY_SURPLUS = (2, 4, 6, 7)
PROFIT_SURPLUS, PROFIT_UNCONFIRMED, PROFIT_CONFIRMED = (2, 4, 6, 7), (1,), (2, 6)
PROFIT_APPLYING, PROFIT_SETTLED = (4, 7), (5,)

MONEY = "decimal(28,2)"

ORDER_MEASURES = ("order_total_amount", "order_amount", "pay_money", "silver_cattle",
                  "red_cattle", "discount")
SHEET_MEASURES = ("all_settle_mny", "surplus_settle_mny", "already_settle_mny",
                  "all_subsidy_mny", "surplus_subsidy_mny", "all_profit_mny",
                  "surplus_profit_mny", "noconfirm_profit_mny", "isconfirm_profit_mny",
                  "applying_profit_mny", "already_profit_mny")
SNAPSHOT_COLUMNS = (("associator_id", "delete_flag", "subsidy_rate", "order_num",
                     "valid_order_num") + ORDER_MEASURES + ("no_transaction_day",)
                    + SHEET_MEASURES + ("associator_num", "member_num", "date_date"))


def _day(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


# What the snapshot reads of an order; the rest is not shuffled.
ORDER_COLUMNS = ("line_order_id", "associator_id", "order_status", "delete_flag", "order_amount",
                 "pay_money", "silver_cattle", "red_cattle", "discount", "creation_time",
                 "payment_time", "update_time")


def merchant_snapshot(merchants: DataFrame, orders: DataFrame, sheets: DataFrame,
                      members: DataFrame, start, end, orders_current: bool = False) -> DataFrame:
    """Snapshot rows for every day ``d`` in ``[start, end)``.

    ``orders`` is the order extract, reduced here to each order's latest
    version; pass ``orders_current=True`` when it already is a current-state
    table (such as the one the order stream keeps), which saves a sort of
    the whole extract."""
    start, end = _day(start), _day(end)
    lo, hi = date_lit(start), date_lit(end)

    first_day = F.greatest(F.to_date("creation_time"), lo)
    live = (merchants.filter(F.to_date("creation_time") < hi)
            .select("associator_id", "delete_flag", "subsidy_rate",
                    first_day.alias("first_day")))
    orders = orders.select(*ORDER_COLUMNS)
    current = orders if orders_current else latest_per_key(orders, "line_order_id",
                                                            "update_time")
    current = current.filter(F.col("delete_flag") == 0)
    valid = F.col("order_status").isin(list(VALID_ORDER_STATUSES))
    paid_day = F.to_date("payment_time")
    paid = (current.filter((paid_day >= lo) & (paid_day < hi))
            .groupBy("associator_id", paid_day.alias("date_date"))
            .agg(F.count(F.lit(1)).alias("order_num"),
                 F.count_if(valid).alias("valid_order_num"),
                 F.sum("order_amount").alias("order_total_amount"),
                 *[status_sum("order_status", VALID_ORDER_STATUSES, c).alias(c)
                   for c in ("order_amount", "pay_money", "silver_cattle",
                             "red_cattle", "discount")]))

    created_day = F.to_date("creation_time")
    history = (current.filter(created_day < hi)
               .select("associator_id", F.greatest(created_day, lo).alias("run_start"),
                       F.col("payment_time").alias("last_paid"))
               .unionByName(live.select("associator_id", lo.alias("run_start"),
                                        F.lit(None).cast("timestamp_ntz").alias("last_paid")))
               .groupBy("associator_id", "run_start")
               .agg(F.max("last_paid").alias("last_paid")))
    along = Window.partitionBy("associator_id").orderBy("run_start")
    runs = history.select(
        "associator_id", "run_start", F.lead("run_start").over(along).alias("next_start"),
        F.max("last_paid").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("last_paid"))
    run_first = F.greatest("run_start", "first_day")
    run_last = F.date_sub(F.coalesce("next_start", hi), 1)
    spine = (live.join(runs, "associator_id", "left").filter(run_first <= run_last)
             .select("associator_id", "delete_flag", "subsidy_rate", "last_paid",
                     F.explode(F.sequence(run_first, run_last, F.expr("INTERVAL 1 DAY")))
                     .alias("date_date")))

    sheet_day = F.to_date("payment_time")
    shown = sheets.filter((F.col("delete_flag") == 0) & (F.col("is_show") == 1)
                          & (sheet_day >= lo) & (sheet_day < hi))
    kind = F.col("sheet_type")
    cost = kind == "cost"
    subsidy = kind == "subsidy"
    profit = (kind == "profit") & (F.col("is_wx_self") == 0)

    def part(cond, states=None):
        pick = cond if states is None else cond & F.col("state").isin(list(states))
        return F.sum(F.when(pick, F.col("amount")))

    settled = (shown.groupBy("associator_id", sheet_day.alias("date_date"))
               .agg(part(cost).alias("all_settle_mny"),
                    part(cost, COST_SURPLUS).alias("surplus_settle_mny"),
                    part(cost, COST_SETTLED).alias("already_settle_mny"),
                    part(subsidy).alias("all_subsidy_mny"),
                    part(subsidy, SUBSIDY_SURPLUS).alias("surplus_subsidy_mny"),
                    part(profit).alias("all_profit_mny"),
                    part(profit, PROFIT_SURPLUS).alias("surplus_profit_mny"),
                    part(profit, PROFIT_UNCONFIRMED).alias("noconfirm_profit_mny"),
                    part(profit, PROFIT_CONFIRMED).alias("isconfirm_profit_mny"),
                    part(profit, PROFIT_APPLYING).alias("applying_profit_mny"),
                    part(profit, PROFIT_SETTLED).alias("already_profit_mny")))

    bound_day = F.to_date("creation_time")
    referred = (members.filter((F.col("delete_flag") == 0) & F.col("bind_ass_id").isNotNull()
                               & (bound_day >= lo) & (bound_day < hi))
                .groupBy(F.col("bind_ass_id").alias("associator_id"),
                         bound_day.alias("date_date"))
                .agg(F.count_if(F.col("bind_type") == "associator").alias("associator_num"),
                     F.count_if(F.col("bind_type") == "member").alias("member_num")))

    keys = ["associator_id", "date_date"]
    joined = fold_joins(spine, [(paid, keys, "left"), (settled, keys, "left"),
                                (referred, keys, "left")])

    def typed(name, dtype):
        return F.col(name).cast(dtype).alias(name)

    rows = joined.select(
        "associator_id", "delete_flag", "subsidy_rate",
        typed("order_num", "bigint"), typed("valid_order_num", "bigint"),
        *[typed(c, MONEY) for c in ORDER_MEASURES],
        F.datediff("date_date", F.to_date("last_paid")).cast("int").alias("no_transaction_day"),
        *[typed(c, MONEY) for c in SHEET_MEASURES],
        typed("associator_num", "bigint"), typed("member_num", "bigint"),
        "date_date")
    # every NULL measure or attribute becomes 0; NULL inactivity means
    # "never traded" and stays
    return fill_nulls(rows, 0, keep=["no_transaction_day"])


def _snapshot_inputs(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "opt_associator"),
            read_table(spark, folder, "shop_line_order"),
            read_table(spark, folder, "settle_sheet_item"),
            read_table(spark, folder, "opt_my_member"))


def written_days(spark: SparkSession, target: str) -> set[_dt.date]:
    """Days already present in a ``date_date``-partitioned table, from
    the partition folders (no data is read)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    days = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("date_date="):
            days.add(_dt.date.fromisoformat(name.split("=", 1)[1]))
    return days


def _runs(days: list[_dt.date]) -> list[tuple[_dt.date, _dt.date]]:
    """Consecutive days grouped into half-open ranges."""
    out = []
    for day in sorted(days):
        if out and out[-1][1] == day:
            out[-1] = (out[-1][0], day + _dt.timedelta(days=1))
        else:
            out.append((day, day + _dt.timedelta(days=1)))
    return out


def backfill(spark: SparkSession, folder: str, target: str, start=None, end=None,
             resume: bool = True, days_per_job: int | None = None) -> list[tuple]:
    """Compute the snapshot for ``[start, end)`` (default: yesterday) into
    ``target``, partitioned by ``date_date``.

    Only the days being run are replaced.  With ``resume``, days already
    in the target are skipped, so a restart after a stop continues at the
    first missing day.  ``days_per_job`` bounds how much work one write
    commits.  Returns the ``(start, end)`` ranges that were computed.
    """
    today = _dt.date.today()
    start = _day(start) if start is not None else today - _dt.timedelta(days=1)
    end = _day(end) if end is not None else start + _dt.timedelta(days=1)
    wanted = [start + _dt.timedelta(days=i) for i in range((end - start).days)]
    if resume:
        done = written_days(spark, target)
        wanted = [d for d in wanted if d not in done]
    ranges = []
    for lo, hi in _runs(wanted):
        step = days_per_job or (hi - lo).days
        cursor = lo
        while cursor < hi:
            stop = min(hi, cursor + _dt.timedelta(days=step))
            ranges.append((cursor, stop))
            cursor = stop
    inputs = _snapshot_inputs(spark, folder)
    for lo, hi in ranges:
        write_days(merchant_snapshot(*inputs, lo, hi), target)
    return ranges


def write_days(rows: DataFrame, target: str) -> None:
    """Replace the days that ``rows`` hold in a snapshot table."""
    (rows.hint("rebalance", "date_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_date").parquet(target))


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- jobs

def daily_merchant_snapshot_job(spark: SparkSession, folder: str,
                                day: str = "2024-03-15") -> DataFrame:
    """The snapshot of one day, appended to a snapshot table; returns the
    day's rows as written."""
    d = _day(day)
    rows = merchant_snapshot(*_snapshot_inputs(spark, folder), d, d + _dt.timedelta(days=1))
    target = run_folder(spark, "merchant_daily_snapshot")
    rows.write.mode("append").partitionBy("date_date").parquet(target)
    return read_snapshot(spark, target).filter(F.col("date_date") == date_lit(d))


def daily_snapshot_backfill_job(spark: SparkSession, folder: str,
                                start: str = "2024-01-01", end: str = "2024-04-01") -> DataFrame:
    """Backfill a date range into a new snapshot table; return the table."""
    target = run_folder(spark, "merchant_snapshot_backfill")
    backfill(spark, folder, target, start, end)
    return read_snapshot(spark, target)


# ------------------------------------- expected results, as DuckDB SQL

def snapshot_sql(start: str, end: str) -> str:
    """DuckDB statement of the snapshot for every day in ``[start, end)``."""
    money = "CAST(COALESCE({0}, 0) AS DECIMAL(28,2)) AS {1}"

    def m(expr, name):
        return money.format(expr, name)

    return f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d)),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY update_time DESC) AS rn
    FROM shop_line_order) WHERE rn = 1 AND delete_flag = 0),
spine AS (
  SELECT a.associator_id, a.delete_flag, a.subsidy_rate, days.d
  FROM opt_associator a JOIN days ON a.creation_time < days.d + INTERVAL 1 DAY),
paid AS (
  SELECT associator_id, CAST(payment_time AS DATE) AS d, COUNT(*) AS order_num,
         COUNT(*) FILTER (WHERE order_status IN (1,3,4)) AS valid_order_num,
         SUM(order_amount) AS order_total_amount,
         SUM(CASE WHEN order_status IN (1,3,4) THEN order_amount END) AS order_amount,
         SUM(CASE WHEN order_status IN (1,3,4) THEN pay_money END) AS pay_money,
         SUM(CASE WHEN order_status IN (1,3,4) THEN silver_cattle END) AS silver_cattle,
         SUM(CASE WHEN order_status IN (1,3,4) THEN red_cattle END) AS red_cattle,
         SUM(CASE WHEN order_status IN (1,3,4) THEN discount END) AS discount
  FROM cur GROUP BY 1, 2),
inact AS (
  SELECT s.associator_id, s.d,
         (SELECT MAX(c.payment_time) FROM cur c WHERE c.associator_id = s.associator_id
            AND c.creation_time < s.d + INTERVAL 1 DAY) AS last_paid
  FROM spine s),
sh AS (
  SELECT associator_id, CAST(payment_time AS DATE) AS d,
    SUM(CASE WHEN sheet_type = 'cost' THEN amount END) AS all_settle_mny,
    SUM(CASE WHEN sheet_type = 'cost' AND state IN (1,3,4) THEN amount END) AS surplus_settle_mny,
    SUM(CASE WHEN sheet_type = 'cost' AND state = 5 THEN amount END) AS already_settle_mny,
    SUM(CASE WHEN sheet_type = 'subsidy' THEN amount END) AS all_subsidy_mny,
    SUM(CASE WHEN sheet_type = 'subsidy' AND state IN (2,4,6,7) THEN amount END)
      AS surplus_subsidy_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 THEN amount END) AS all_profit_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 AND state IN (2,4,6,7)
        THEN amount END) AS surplus_profit_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 AND state = 1 THEN amount END)
      AS noconfirm_profit_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 AND state IN (2,6) THEN amount END)
      AS isconfirm_profit_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 AND state IN (4,7) THEN amount END)
      AS applying_profit_mny,
    SUM(CASE WHEN sheet_type = 'profit' AND is_wx_self = 0 AND state = 5 THEN amount END)
      AS already_profit_mny
  FROM settle_sheet_item WHERE delete_flag = 0 AND is_show = 1 GROUP BY 1, 2),
mem AS (
  SELECT bind_ass_id AS associator_id, CAST(creation_time AS DATE) AS d,
         COUNT(*) FILTER (WHERE bind_type = 'associator') AS associator_num,
         COUNT(*) FILTER (WHERE bind_type = 'member') AS member_num
  FROM opt_my_member WHERE delete_flag = 0 AND bind_ass_id IS NOT NULL GROUP BY 1, 2)
SELECT s.associator_id, s.delete_flag,
  CAST(COALESCE(s.subsidy_rate, 0) AS DECIMAL(6,4)) AS subsidy_rate,
  CAST(COALESCE(p.order_num, 0) AS BIGINT) AS order_num,
  CAST(COALESCE(p.valid_order_num, 0) AS BIGINT) AS valid_order_num,
  {m('p.order_total_amount', 'order_total_amount')}, {m('p.order_amount', 'order_amount')},
  {m('p.pay_money', 'pay_money')}, {m('p.silver_cattle', 'silver_cattle')},
  {m('p.red_cattle', 'red_cattle')}, {m('p.discount', 'discount')},
  CAST(s.d - CAST(i.last_paid AS DATE) AS INTEGER) AS no_transaction_day,
  {', '.join(m('sh.' + c, c) for c in SHEET_MEASURES)},
  CAST(COALESCE(mem.associator_num, 0) AS BIGINT) AS associator_num,
  CAST(COALESCE(mem.member_num, 0) AS BIGINT) AS member_num,
  s.d AS date_date
FROM spine s
LEFT JOIN paid p ON p.associator_id = s.associator_id AND p.d = s.d
LEFT JOIN inact i ON i.associator_id = s.associator_id AND i.d = s.d
LEFT JOIN sh ON sh.associator_id = s.associator_id AND sh.d = s.d
LEFT JOIN mem ON mem.associator_id = s.associator_id AND mem.d = s.d
"""


DAILY_MERCHANT_SNAPSHOT_SQL = snapshot_sql("2024-03-15", "2024-03-16")
DAILY_SNAPSHOT_BACKFILL_SQL = snapshot_sql("2024-01-01", "2024-04-01")
