import pytest
from pyspark.sql import Row

from tillbook.plans import net_sales as ns
from tests.conftest import table_set
from tests.oracle import assert_same

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", [
    (ns.net_sales_per_goods_job, ns.NET_SALES_PER_GOODS_SQL),
    (ns.net_sales_by_period_job, ns.NET_SALES_BY_PERIOD_SQL),
    (ns.net_sales_legacy_fanout_job, ns.NET_SALES_LEGACY_FANOUT_SQL),
    (ns.net_sales_apply_job, ns.NET_SALES_APPLIED_SQL),
    (ns.net_sales_bulk_upsert_sql_job, ns.NET_SALES_UPSERT_STATEMENT_SQL),
    (ns.net_sales_upsert_sql_per_shard_job, ns.NET_SALES_UPSERT_STATEMENT_PER_SHARD_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    folder = table_set(tables)
    assert_same(job(spark, folder), folder, sql)


def _small(spark):
    orders = spark.createDataFrame(
        [(1, 2), (2, 1), (3, None)], "order_id long, order_type int")
    lines = spark.createDataFrame(
        [(10, 1, 100, 5), (11, 1, 101, None), (12, 2, 100, 9), (13, 3, 100, 4),
         (14, 1, 999, 3)],
        "order_goods_sku_id long, order_id long, goods_id long, num int")
    returns = spark.createDataFrame(
        [(10, 1), (10, 2), (11, None), (77, 5)],
        "order_goods_sku_id long, after_sale_goods_num int")
    goods = spark.createDataFrame([(100, 7), (101, 8)], "goods_id long, sharding_key long")
    return orders, lines, returns, goods


def test_returns_summed_per_line_first(spark):
    rows = ns.net_sales(*_small(spark)).orderBy("goods_id").collect()
    assert rows == [Row(goods_id=100, sku_num=5, return_num=3, sales_num=2, sharding_key=7),
                    Row(goods_id=101, sku_num=0, return_num=0, sales_num=0, sharding_key=8)]


def test_fanout_counts_units_per_return(spark):
    rows = ns.net_sales(*_small(spark), fanout=True).orderBy("goods_id").collect()
    assert rows[0].sku_num == 10 and rows[0].return_num == 3 and rows[0].sales_num == 7


def test_statement_text_and_empty_input(spark):
    sales = spark.createDataFrame([(5, -2, 3), (4, 1, 3)],
                                  "goods_id long, sales_num long, sharding_key long")
    text = ns.bulk_upsert_statements(sales).collect()[0].statement
    assert text.split("\n") == [
        "INSERT INTO pro_goods(goods_id, real_sales_num, sharding_key, category_id, "
        "supplier_id, type_id, brand_id, name, new_time, carriage_time, article_no) VALUES",
        '(4, 1, 3, 0, 0, 0, 0, "", "1991-01-01", "1991-01-01", ""),',
        '(5, -2, 3, 0, 0, 0, 0, "", "1991-01-01", "1991-01-01", "")',
        "ON DUPLICATE KEY UPDATE real_sales_num = VALUES(real_sales_num);"]
    assert ns.bulk_upsert_statements(sales.limit(0)).count() == 0
