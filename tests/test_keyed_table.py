import os

import pytest

from tests.conftest import table_set
from tests.oracle import assert_same
from tillbook.plans import merchants
from tillbook.sinks.keyed_table import KeyedTable
from tillbook.sources.tables import read_table

SCHEMA = "id long, name string, v int"


def files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_daily_merge_ends_with_the_upserted_table(spark, scratch_dir):
    folder = table_set("odd")
    orders = read_table(spark, folder, "shop_line_order").where("update_time < '2024-01-12'")
    log = merchants.merge_daily_orders(orders, scratch_dir + "/t", 3).collect()
    table = KeyedTable(spark, scratch_dir + "/t", orders.schema, ["line_order_id"], 3)
    assert sum(r.inserted_num for r in log) == log[-1].total_num == table.read().count()
    want = merchants.MERCHANT_ORDER_UPSERT_SQL.replace(
        "FROM shop_line_order)", "FROM shop_line_order WHERE update_time < '2024-01-12')")
    assert_same(table.read(), folder, want)
