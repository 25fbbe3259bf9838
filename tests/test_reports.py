"""Each job against a DuckDB statement of its result, on sf0.01 and on the
table set with nulls, repeated rows and repeated keys."""

import pytest

from tillbook.plans import audits, copies, ledgers, merchants, prices, trades
from tests.conftest import table_set
from tests.oracle import assert_same

CASES = [
    (prices.goods_price_from_sku_job, prices.GOODS_PRICE_FROM_SKU_SQL),
    (prices.price_update_statements_job, prices.PRICE_UPDATE_STATEMENTS_SQL),
    (prices.price_update_statement_page_job, prices.PRICE_UPDATE_STATEMENT_PAGE_SQL),
    (trades.latest_trade_per_shopper_job, trades.LATEST_PAID_TRADE_PER_SHOPPER_SQL),
    (trades.marketplace_sales_feed_job, trades.MARKETPLACE_SALES_FEED_SQL),
    (trades.shopper_rfm_job, trades.SHOPPER_RFM_SQL),
    (trades.shop_trade_scorecard_job, trades.SHOP_TRADE_SCORECARD_SQL),
    (trades.preferred_accounts_job, trades.PREFERRED_ACCOUNTS_SQL),
    (trades.reset_test_env_job, trades.TEST_ENV_RESET_SQL),
    (merchants.merchant_id_bounds_job, merchants.MERCHANT_ID_BOUNDS_SQL),
    (merchants.merchant_location_label_job, merchants.MERCHANT_LOCATION_LABEL_SQL),
    (merchants.merchant_range_read_job, merchants.MERCHANT_RANGE_READ_SQL),
    (merchants.order_extract_distinct_job, merchants.ORDER_EXTRACT_DISTINCT_SQL),
    (merchants.merchant_order_upsert_job, merchants.MERCHANT_ORDER_UPSERT_SQL),
    (merchants.merchant_order_insert_ignore_job, merchants.MERCHANT_ORDER_INSERT_IGNORE_SQL),
    (merchants.remark_pattern_search_job, merchants.REMARK_PATTERN_SEARCH_SQL),
    (audits.table_row_counts_job, audits.TABLE_ROW_COUNTS_SQL),
    (audits.column_width_audit_job, audits.COLUMN_WIDTH_AUDIT_SQL),
    (ledgers.normalized_trades_job, ledgers.NORMALIZED_TRADES_SQL),
    (ledgers.cash_flow_ledger_job, ledgers.CASH_FLOW_LEDGER_SQL),
    (ledgers.commission_ledger_job, ledgers.COMMISSION_LEDGER_SQL),
    (ledgers.shop_daily_cash_job, ledgers.SHOP_DAILY_CASH_SQL),
    (ledgers.guide_monthly_statement_job, ledgers.GUIDE_MONTHLY_STATEMENT_SQL),
    (copies.trade_batch_copy_job, copies.TRADE_MONTH_COPY_SQL),
    (copies.table_copy_by_position_job, copies.TABLE_COPY_BY_POSITION_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder = table_set(tables)
    assert_same(job(spark, folder), folder, sql)
