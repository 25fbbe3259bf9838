import datetime as dt
from decimal import Decimal

from tillbook.plans.restatement import restate
from tillbook.plans.snapshot import merchant_snapshot, read_snapshot, write_days

START, END = "2024-01-01", "2024-01-08"
ORDERS = ("line_order_id long, associator_id long, order_status int, delete_flag int, order_amount decimal(18,2), "
          "pay_money decimal(18,2), silver_cattle decimal(18,2), red_cattle decimal(18,2), discount decimal(18,2), "
          "creation_time timestamp_ntz, payment_time timestamp_ntz, update_time timestamp_ntz")


def order(number, merchant, paid, updated, deleted=0, amount=5):
    zero = Decimal(0)
    return (number, merchant, 1, deleted, Decimal(amount), zero, zero, zero, zero, dt.datetime(2024, 1, 1),
            paid and dt.datetime(2024, 1, paid), dt.datetime(2024, 1, updated))


def test_late_orders(spark, scratch_dir):
    made = dt.datetime(2023, 12, 1)
    merchants = spark.createDataFrame([(m, 0, Decimal("0.1"), made) for m in (1, 2, 3, 4)],
                                      "associator_id long, delete_flag int, subsidy_rate decimal(6,4), creation_time timestamp_ntz")
    sheets = spark.createDataFrame(
        [(1, "cost", 1, Decimal(9), 0, 1, 0, dt.datetime(2024, 1, 3))],
        "associator_id long, sheet_type string, state int, amount decimal(18,2), delete_flag int, is_show int, is_wx_self int, "
        "payment_time timestamp_ntz")
    members = spark.createDataFrame([(1, "member", 0, dt.datetime(2024, 1, 3))],
                                    "bind_ass_id long, bind_type string, delete_flag int, creation_time timestamp_ntz")
    known = spark.createDataFrame([order(10, 1, 2, 2), order(11, 2, 3, 3), order(12, 3, 4, 4), order(13, 4, 4, 4)], ORDERS)
    late = spark.createDataFrame([
        order(10, 1, 3, 9),                # paid a day later
        order(11, 3, 3, 9),                # moved to another merchant
        order(13, 4, 4, 9),                # nothing new
        order(14, 1, None, 9, deleted=1),  # deleted at once
    ], ORDERS)
    target = scratch_dir + "/snapshot"
    write_days(merchant_snapshot(merchants, known, sheets, members, START, END), target)
    stored = set(read_snapshot(spark, target).collect())
    whole = set(merchant_snapshot(merchants, known.union(late), sheets, members, START, END).collect())
    changed = restate(target, merchants, sheets, members, known, late, START, END).collect()
    assert set(changed) == whole - stored and {r.associator_id for r in changed} == {1, 2, 3}
    assert len(changed) == len(set(changed))
    assert set(read_snapshot(spark, target).collect()) == whole
    assert restate(target, merchants, sheets, members, known, late, START, END).count() == 0
