import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillbook.plans import snapshot as sn
from tests.conftest import table_set
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_daily_matches_sql(spark, tables):
    folder = table_set(tables)
    assert_same(sn.daily_merchant_snapshot_job(spark, folder), folder,
                sn.DAILY_MERCHANT_SNAPSHOT_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_matches_sql(spark, tables):
    folder = table_set(tables)
    assert_same(sn.daily_snapshot_backfill_job(spark, folder), folder,
                sn.DAILY_SNAPSHOT_BACKFILL_SQL)


def test_backfill_resumes_and_replaces(spark, scratch_dir):
    folder = table_set("odd")
    whole = scratch_dir + "/whole"
    sn.backfill(spark, folder, whole, "2024-03-01", "2024-03-11")
    parts = scratch_dir + "/parts"
    # an interrupted run that wrote only the first days
    assert sn.backfill(spark, folder, parts, "2024-03-01", "2024-03-04") == [
        (dt.date(2024, 3, 1), dt.date(2024, 3, 4))]
    ranges = sn.backfill(spark, folder, parts, "2024-03-01", "2024-03-11", days_per_job=4)
    assert ranges == [(dt.date(2024, 3, 4), dt.date(2024, 3, 8)),
                      (dt.date(2024, 3, 8), dt.date(2024, 3, 11))]
    # running a day again replaces it instead of appending
    sn.backfill(spark, folder, parts, "2024-03-05", "2024-03-06", resume=False)
    a = sn.read_snapshot(spark, whole)
    b = sn.read_snapshot(spark, parts)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert b.groupBy("associator_id", "date_date").count().filter(F.col("count") > 1).count() == 0


def _small(spark):
    merchants = spark.createDataFrame(
        [(1, 0, None, dt.datetime(2024, 1, 1)), (2, 1, None, dt.datetime(2024, 3, 2))],
        "associator_id long, delete_flag int, subsidy_rate decimal(6,4), "
        "creation_time timestamp_ntz")
    orders = spark.createDataFrame(
        [(10, 1, 1, 0, 5.0, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 10),
          dt.datetime(2024, 3, 1, 11)),
         (11, 1, 2, 0, 7.0, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 12),
          dt.datetime(2024, 3, 1, 13)),
         (12, 1, 1, 0, 3.0, dt.datetime(2024, 3, 2, 9), dt.datetime(2024, 3, 4, 9),
          dt.datetime(2024, 3, 4, 10))],
        "line_order_id long, associator_id long, order_status int, delete_flag int, "
        "order_amount double, creation_time timestamp_ntz, payment_time timestamp_ntz, "
        "update_time timestamp_ntz")
    orders = orders.withColumns({c: F.col("order_amount").cast("decimal(18,2)")
                                 for c in ("order_amount", "pay_money", "silver_cattle",
                                           "red_cattle", "discount")})
    sheets = spark.createDataFrame(
        [], "associator_id long, sheet_type string, amount decimal(18,2), state int, "
            "is_show int, is_wx_self int, delete_flag int, payment_time timestamp_ntz")
    members = spark.createDataFrame(
        [], "bind_type string, bind_ass_id long, delete_flag int, creation_time timestamp_ntz")
    return merchants, orders, sheets, members


def test_counts_and_inactivity(spark):
    rows = {(r.associator_id, r.date_date): r for r in
            sn.merchant_snapshot(*_small(spark), "2024-03-01", "2024-03-05").collect()}
    day1 = rows[(1, dt.date(2024, 3, 1))]
    assert day1.order_num == 2 and day1.valid_order_num == 1
    assert day1.no_transaction_day == 0
    # created on 3-02, paid on 3-04: inactivity is negative on the creation day
    assert rows[(1, dt.date(2024, 3, 2))].no_transaction_day == -2
    # a merchant without orders: measures 0, inactivity NULL, present from its creation day
    assert (2, dt.date(2024, 3, 1)) not in rows
    day = rows[(2, dt.date(2024, 3, 2))]
    assert day.order_num == 0 and day.no_transaction_day is None


def test_inactivity_is_known_before_days_are_laid_out(spark):
    plan = sn.merchant_snapshot(*_small(spark), "2024-03-01", "2024-03-05")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and plan.index("Generate explode") < plan.index("Window [")


def test_backfill_command(spark, scratch_dir, capsys):
    from tillbook import cli
    args = ["backfill", "--tables", table_set("odd"), "--target", scratch_dir + "/snap",
            "--start", "2024-03-01", "--end", "2024-03-03"]
    assert cli.main(args, spark=spark) == 0
    assert cli.main(args, spark=spark) == 0
    out = capsys.readouterr().out
    assert out.count("computed") == 1
    days = sn.written_days(spark, scratch_dir + "/snap")
    assert days == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}


def test_snapshot_from_current_state_table(spark):
    from tillbook.operators.relational import latest_per_key
    m, o, s, mem = sn._snapshot_inputs(spark, table_set("odd"))
    current = latest_per_key(o, "line_order_id", "update_time")
    a = sn.merchant_snapshot(m, o, s, mem, "2024-03-10", "2024-03-12")
    b = sn.merchant_snapshot(m, current, s, mem, "2024-03-10", "2024-03-12", orders_current=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
