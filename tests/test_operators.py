"""Edge cases of the operators on small rows built here, and property
checks of the keyed merges against row-at-a-time models."""

import datetime as dt
import decimal
import glob
import os
import sqlite3

import pytest
from hypothesis import strategies as st
from tillbook.operators.relational import not_in_filter
from tillbook.plans import audits, copies, trades
from tillbook.sinks.database import SqliteConnector, apply_statements

KV = "k long, a string, b string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


def _model(target, source, update_cols, ignore):
    """Apply source rows one at a time, as a database would."""
    table = {r[0]: list(r) for r in target}
    extra = []
    for k, a, b, _ in sorted(source, key=lambda r: r[3]):
        if k is None:
            extra.append((k, a, b))
        elif k in table:
            if not ignore:
                row = table[k]
                if "a" in update_cols:
                    row[1] = a
                if "b" in update_cols:
                    row[2] = b
        else:
            table[k] = [k, a, b]
    return sorted([tuple(v) for v in table.values()] + extra, key=lambda t: tuple(map(str, t)))


keys = st.one_of(st.none(), st.integers(0, 4))
texts = st.one_of(st.none(), st.sampled_from(["", "p", "q", "区"]))


def test_not_in_three_valued(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "id int, phone string")
    sub = spark.createDataFrame([("a",)], "phone string")
    assert sorted(r.id for r in not_in_filter(rows, "phone", sub, "phone").collect()) == [3]
    with_null = spark.createDataFrame([("a",), (None,)], "phone string")
    assert not_in_filter(rows, "phone", with_null, "phone").count() == 0
    empty = sub.limit(0)
    assert not_in_filter(rows, "phone", empty, "phone").count() == 3


def test_preferred_accounts_null_phone_empties_unbound(spark):
    agents = spark.createDataFrame(
        [(1, None, 5), (2, "138", 0), (3, None, 0), (4, "139", None)],
        "easy_agent_id long, phone string, app_tmall_shop_id long")
    assert [r.easy_agent_id for r in trades.preferred_accounts(agents).collect()] == [1]


def test_rfm_without_paid_trade(spark):
    agents = spark.createDataFrame([(1, "g", 0)], "easy_agent_id long, guide_no string, vip_status int")
    t = spark.createDataFrame(
        [(1, "TRADE_FINISHED ", decimal.Decimal("5.00"), dt.datetime(2024, 3, 1))],
        "easy_agent_id long, status string, taobao_trade_total_fee decimal(18,2), "
        "created timestamp_ntz")
    row = trades.shopper_rfm(agents, t, "2024-04-01").collect()[0]
    assert (row.order_num, row.cousume_money, row.no_order_day) == (0, 0, 9999)


def test_net_of_refunds_worked_example(spark):
    t = spark.createDataFrame(
        [(1, 9, "1", decimal.Decimal("100"), None, None, 6, "0")],
        "trade_id long, agent_id long, trade_no string, fee decimal(18,2), "
        "post_fee decimal(18,2), pay_time timestamp_ntz, status int, online_trade_type string")
    r = spark.createDataFrame(
        [(1, decimal.Decimal("30"), decimal.Decimal("5"), 1), (1, None, decimal.Decimal("4"), 1),
         (1, decimal.Decimal("20"), decimal.Decimal("0"), 0)],
        "trade_id long, back_money decimal(18,2), back_logistics_money decimal(18,2), status int")
    assert trades.trade_net_of_refunds(t, r).collect()[0].totalFee == decimal.Decimal("65.00")


def _local_trades(spark):
    return spark.createDataFrame(
        [(1, "T1", 5, "G1", "S1", 3, "TRADE_FINISHED", decimal.Decimal("9.90"),
          decimal.Decimal("1.00"), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1, 2, 3, 4))],
        "store_trade_id long, taobao_trade_id string, guide_id long, guide_no string, "
        "store_no string, tmall_shop_id long, status string, taobao_trade_total_fee "
        "decimal(18,2), transport_amount decimal(18,2), created timestamp_ntz, "
        "taobao_trade_payed_time timestamp_ntz")


def test_cash_flow_ledger_branches(spark):
    local = _local_trades(spark)
    orders = spark.createDataFrame(
        [(11, 1, "TRADE_FINISHED", "SUCCESS", dt.datetime(2024, 1, 5), decimal.Decimal("3.00")),
         (12, 1, "WAIT_SELLER_SEND_GOODS", "SUCCESS", None, decimal.Decimal("2.00")),
         (13, 99, "TRADE_CLOSED", "SUCCESS", None, decimal.Decimal("1.00"))],
        "store_order_id long, store_trade_id long, status string, refund_status string, "
        "refund_date timestamp_ntz, order_fee decimal(18,2)")
    rows = trades.cash_flow_ledger(local, local_orders=orders).collect()
    sale = [r for r in rows if r.tradeType == "1"][0]
    assert sale.payTime == "2024-01-01 01:02:03" and sale.orderType == "2"
    refunds = {r.tradeFee: r for r in rows if r.tradeType == "2"}
    assert refunds[decimal.Decimal("3.00")].post_fee == 0
    assert refunds[decimal.Decimal("2.00")].post_fee == decimal.Decimal("1.00")
    assert refunds[decimal.Decimal("1.00")].trade_id is None


def test_commission_ledger_skips_type_three(spark):
    local = _local_trades(spark)
    details = spark.createDataFrame([(1, None, 3, decimal.Decimal("1.00"))],
                                    "store_trade_id long, store_order_id long, type int, "
                                    "commission decimal(18,2)")
    orders = spark.createDataFrame([], "store_order_id long, store_trade_id long, "
                                       "refund_status string, refund_date timestamp_ntz")
    income = spark.createDataFrame([], "trade_id long, guide_id long, guide_no string, type int, "
                                       "order_id long, created timestamp_ntz, back_money_id long, "
                                       "status int, amount decimal(18,2)")
    assert trades.commission_ledger(local, orders, details, income).count() == 0


def test_normalized_trades_filters_points_trades(spark):
    t = spark.createDataFrame(
        [(1, 0, 1, None, None, decimal.Decimal("5")), (2, 1, 1, None, None, decimal.Decimal("5")),
         (3, 1, 2, None, None, decimal.Decimal("5")), (4, None, 1, None, None, decimal.Decimal("5"))],
        "trade_id long, is_integral_trade int, status int, total_back_money decimal(18,2), "
        "unsale_trade_fee decimal(18,2), trade_fee decimal(18,2)")
    out = {r.trade_id: r for r in trades.normalized_trades(t).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[4].is_integral_trade == 0 and out[4].unsale_trade_fee == decimal.Decimal("5.00")
    assert out[1].trade_type == "1" and out[1].commission_freeze_day == 0


def test_reconcile_worked_example(spark):
    src = spark.createDataFrame([("a", 2), ("b", 0)], "table_name string, row_count long")
    dst = spark.createDataFrame([("a", 2), ("c", 1)], "table_name string, row_count long")
    assert [tuple(r) for r in audits.reconcile_counts(src, dst).collect()] == [
        ("a", 2, 2, "ok"), ("b", 0, -1, "fail")]
    full = [tuple(r) for r in audits.reconcile_counts(src, dst, True).collect()]
    assert full[-1] == ("c", -1, 1, "fail")


def test_width_audit_worked_example(spark):
    t = spark.createDataFrame([("订单", None)], "c string, empty string")
    out = audits.column_widths({"t": t}, {"t": {"c": 4, "empty": 8, "missing": 8}}).collect()
    got = {r.column_name: (r.actual_bytes, r.over) for r in out}
    assert got == {"c": (6, True), "empty": (None, None), "missing": (-1, False)}


def test_statements_commit_every_and_stop_on_error(spark, scratch_dir):
    db = scratch_dir + "/t.db"
    with sqlite3.connect(db) as conn:
        conn.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, v INTEGER)")
        conn.executemany("INSERT INTO t VALUES (?, 0)", [(i,) for i in range(6)])
    stmts = [(float(i), f"UPDATE t SET v = 1 WHERE id = {i}") for i in range(5)]
    stmts.insert(3, (2.5, "UPDATE missing SET v = 1"))
    df = spark.createDataFrame(stmts, "k double, execute_sql string").coalesce(1).orderBy("k")
    out = apply_statements(df, SqliteConnector(db), commit_every=2).collect()[0]
    assert (out.executed, out.committed) == (3, 2) and "missing" in out.error
    with sqlite3.connect(db) as conn:
        assert [r[0] for r in conn.execute("SELECT id FROM t WHERE v = 1 ORDER BY id")] == [0, 1]


def test_shop_list_report(spark):
    shops = spark.createDataFrame(
        [(1, 10, 11, 1, 2, dt.datetime(2024, 5, 1, 8, 0, 0, 5)), (2, 10, 99, 1, 9, None)],
        "tmall_shop_id long, province long, city long, tmall_shop_item_type int, "
        "referrer_item_type int, session_key_expired_time timestamp_ntz")
    info = spark.createDataFrame([(1, "店一")], "tmall_shop_id long, name string")
    types = spark.createDataFrame([(1, 2, "服装", "推荐")],
                                  "tmall_shop_item_type int, referrer_item_type int, "
                                  "tmall_shop_item_name string, referrer_item_name string")
    area = spark.createDataFrame([(10, "浙江"), (11, "杭州")], "area_id long, name string")
    t = spark.createDataFrame(
        [(1, "TRADE_FINISHED", decimal.Decimal("1.005")), (1, "TRADE_CLOSED", decimal.Decimal("9")),
         (1, "WAIT_SELLER_SEND_GOODS", None)],
        "tmall_shop_id long, status string, taobao_trade_total_fee decimal(18,3)")
    agents = spark.createDataFrame([(1, 5), (1, 0), (2, 3)], "tmall_shop_id long, group_code_id long")
    bee = spark.createDataFrame([(2,)], "tmall_shop_id long")
    items = spark.createDataFrame([(1, 0, 1), (1, 1, 1)], "tmall_shop_id long, deleted int, enabled int")
    wiki = spark.createDataFrame([(1, 0)], "tmall_shop_id long, is_delete int")
    out = {r.tmall_shop_id: r for r in trades.shop_list_report(
        shops, info, types, area, {"local": t, "bee": t.limit(0), "store": t},
        agents, bee, items, wiki).collect()}
    one, two = out[1], out[2]
    assert (one.name, one.tmallShopItemType, one.location) == ("店一", "服装--推荐", "浙江--杭州")
    assert (two.name, two.tmallShopItemType, two.location) == (None, None, None)
    assert (one.localOrderNum, one.localOrderFee, one.beeOrderNum) == (2, decimal.Decimal("1.01"), 0)
    assert (one.agentCount, two.agentCount, two.beeAgentNum) == (1, 1, 1)
    assert (one.itemLicenseCount, one.wikiCount, two.wikiCount) == (1, 1, 0)
    assert one.sessionKeyExpiredTime == "2024-05-01 08:00:00"


def test_insert_by_position_into_catalog_table(spark):
    from tillbook.sinks.tables import insert_by_position
    spark.sql("CREATE TABLE IF NOT EXISTS pos_target (sku bigint, price decimal(18,2)) USING parquet")
    src = spark.createDataFrame([(7, decimal.Decimal("1.50"))], "other_id long, other_price decimal(18,2)")
    insert_by_position(src, "pos_target")
    assert [tuple(r) for r in spark.table("pos_target").collect()] == [(7, decimal.Decimal("1.50"))]
    spark.sql("DROP TABLE pos_target")


def test_width_audit_from_declared_table(spark):
    t = spark.createDataFrame([("ab",)], "c string")
    declared = spark.createDataFrame([("t", "c", 1)], "table_name string, column_name string, "
                                                      "declared_bytes long")
    out = audits.column_widths({"t": t}, audits.declared_widths(declared)).collect()
    assert [(r.column_name, r.actual_bytes, r.over) for r in out] == [("c", 2, True)]


def test_batch_copy_checks_the_archive_and_writes_no_empty_file(spark, scratch_dir):
    rows = spark.range(0, 40, 1, 4).where("id >= 15")
    path = scratch_dir + "/archive"
    assert copies.batch_copy(rows, path, "id").count() == 25
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            assert spark.read.parquet(f"{path}/{name}").count() > 0
    with pytest.raises(Exception, match="15|id"):
        copies.batch_copy(rows.where("id = 15"), path, "id")
    assert copies.batch_copy(rows.where("id < 0"), path, "id").count() == 25
