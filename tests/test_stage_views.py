import datetime as dt

from tillbook.plans.stage_views import latest_stages, publish_stages


def test_order_cycles_and_failures(spark, scratch_dir):
    spark.range(3).write.parquet(scratch_dir + "/t")
    spark.range(5).createOrReplaceTempView("left_over")   # of another job
    stages = {
        "Top": "SELECT * FROM middle WHERE id IN (SELECT id FROM base);", "middle": "SELECT * FROM BASE", "base": "SELECT id FROM t",
        "me": "SELECT * FROM me", "above_me": "SELECT * FROM me", "broken": "SELEC 1", "missing": "SELECT * FROM left_over",
        "on_missing": "SELECT * FROM missing", "fails_late": "SELECT raise_error('no') AS x FROM t",
        "named": "WITH top AS (SELECT 1 AS id) SELECT * FROM top",
    }
    want = {"top": ("ok", 2, 3), "middle": ("ok", 1, 3), "base": ("ok", 0, 3), "me": ("cycle", None, None),
            "above_me": ("failed", None, None), "broken": ("failed", None, None), "missing": ("failed", None, None),
            "on_missing": ("failed", None, None), "fails_late": ("failed", None, None), "named": ("ok", 0, 1)}
    for listed in (list(stages.items()), list(stages.items())[::-1]):
        got = publish_stages(spark, spark.createDataFrame(listed, "name string, body string"), {"t": scratch_dir + "/t"})
        assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert spark.newSession().table("global_temp.top").count() == 3


def test_latest_file_of_a_stage(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    files = spark.createDataFrame(
        [(1, late, "-- table_name: A\n-- statment\nSELECT 1\n"), (2, early, "-- table_name: a\n-- statment\nSELECT 2\n"),
         (3, late, "-- table_name: a\n-- statment\n"), (4, early, "-- statment\nSELECT 4\n")],
        "file_id long, modified_time timestamp_ntz, body string")
    assert [tuple(r) for r in latest_stages(files).collect()] == [("a", "SELECT 1\n")]
