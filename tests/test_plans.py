"""Physical plan properties: filters reach the scan, one scan per table
where the job promises it, and no Python stage in plain reports."""

import re

from tillbook.plans import audits, merchants, net_sales, trades
from tests.conftest import table_set


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scan_count(df, table):
    """Parquet scan nodes reading ``table`` (reused exchanges not counted)."""
    return len(re.findall(rf"Location: \S+ \[[^\]]*/{table}\.parquet\]", _formatted(df)))


def test_range_filter_is_pushed(spark):
    df = merchants.merchant_range_read_job(spark, table_set("sf0.01"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(associator_id,0)" in plan and "LessThan(associator_id,200000)" in plan


def test_order_type_filter_is_pushed_and_columns_pruned(spark):
    df = net_sales.net_sales_per_goods_job(spark, table_set("sf0.01"))
    plan = _plan(df)
    assert "In(order_type, [2,3,4,5,7])" in plan
    assert "ReadSchema: struct<order_id:bigint,order_type:int>" in _formatted(df)


def test_width_audit_scans_each_table_once(spark):
    folder = table_set("sf0.01")
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in audits.DECLARED_WIDTHS}
    df = audits.column_widths(tables, audits.DECLARED_WIDTHS)
    for name in audits.DECLARED_WIDTHS:
        assert _scan_count(df, name) == 1, name


def test_scorecard_scans_each_child_once(spark):
    df = trades.shop_trade_scorecard_job(spark, table_set("sf0.01"))
    assert _scan_count(df, "store_local_trade") == 1
    assert _scan_count(df, "easy_agent") == 1


def test_reports_run_without_python(spark):
    folder = table_set("sf0.01")
    for job in (trades.shopper_rfm_job, trades.preferred_accounts_job,
                trades.latest_trade_per_shopper_job, net_sales.net_sales_per_goods_job):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
