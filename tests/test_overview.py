from tillbook.plans import overview, views
from tests.conftest import table_set


def test_overview_by_hand(spark):
    merchants = spark.createDataFrame(
        [(1, "a1", "t1", "Corner Shop", "P", "C", "D", "2024-01-02"), (2, "a2", None, "Kiosk", None, None, None, None)],
        "associator_id long, account_id string, my_terminal_code string, associator_name string, "
        "province_name string, city_name string, district_name string, first_order_time string")
    members = spark.createDataFrame([(1, 10, 3)], "associator_id long, total_member_count int, today_member_count int")
    referred = spark.createDataFrame([(2, 4)], "associator_id long, terminal_count int")
    orders = spark.createDataFrame(
        [(1, 1.5, 2.5, 2, 9.0, 7), (3, 1.0, 1.0, 1, 1.0, 1)],
        "associator_id long, yestoday_amount double, today_amount double, today_order_count int, "
        "order_amount double, order_count int")
    got = overview.merchant_overview(merchants, {"om": members, "toa": referred, "slo": orders})
    assert {tuple(r) for r in got.collect()} == {
        (1, "a1", "t1", "Corner Shop", "P", "C", "D", "2024-01-02", 10, 3, None, 1.5, 2.5, 2, 9.0, 7),
        (2, "a2", None, "Kiosk", None, None, None, None, None, None, 4, None, None, None, None, None)}
    assert got.columns[1] == "商家账号" and got.columns[-1] == "交易订总数"


def test_overview_from_stage_files(spark):
    folder = table_set("sf0.01")
    got = overview.merchant_overview_job(spark, folder)
    assert len(got.columns) == 16
    assert got.count() == spark.table("oa").count() > 0


def test_staged_query(spark):
    tables = {"shops": spark.createDataFrame([(1, 5), (2, 7)], "id int, sales int")}
    stages = spark.createDataFrame([("big", "SELECT id FROM shops WHERE sales > 5;"), ("none", " ")],
                                   "name string, body string")
    assert [r.id for r in overview.staged_query(spark, tables, stages, "SELECT * FROM big").collect()] == [2]
    assert overview.staged_query(spark, tables, stages, " ") is None


def test_publish_views_queryable(spark):
    out = {r.view_name: r.row_count for r in
           views.publish_report_views_job(spark, table_set("sf0.01")).collect()}
    assert spark.table("store_trade_online").count() == out["store_trade_online"]
    assert set(out) >= {"easy_agent_view", "store_guide_group_condition", "web_tmallshoplist"}
