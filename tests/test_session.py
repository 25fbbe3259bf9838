from tillbook.session import output_root, run_folder


def test_output_root_and_fresh_run_folders(spark, scratch_dir):
    before = spark.conf.get("tillbook.output.dir")
    try:
        spark.conf.set("tillbook.output.dir", scratch_dir + "/out/")
        assert output_root(spark) == scratch_dir + "/out"
        a, b = run_folder(spark, "job"), run_folder(spark, "job")
        assert a != b and a.startswith(scratch_dir + "/out/job/")
    finally:
        spark.conf.set("tillbook.output.dir", before)


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"


def test_version_micros_ignore_the_session_zone(spark):
    import datetime as dt
    from tillbook.functions.scalar import ntz_micros
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 123456),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(ntz_micros("t").alias("u")).collect()[0].u
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = int((dt.datetime(2024, 3, 10, 2, 30, 0, 123456) - dt.datetime(1970, 1, 1))
               / dt.timedelta(microseconds=1))
    assert got == want


def test_timestamp_text_ignores_the_session_zone(spark):
    import datetime as dt
    from tillbook.functions.scalar import format_ts
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 31, 59, 999999),), (None,)],
                               "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.s for r in df.select(format_ts("t").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:31:59", None]
