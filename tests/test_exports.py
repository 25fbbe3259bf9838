import datetime as dt
import decimal
import glob
import os


from tillbook.plans.exports import ingest_workbooks
from tillbook.sinks.exports import export_by_group, export_csv, read_csv_text, read_csv_typed
from tillbook.sinks.workbook import decode_workbook, encode_workbook, write_workbooks

SCHEMA = ("id long, name string, price decimal(18,2), qty int, at timestamp_ntz")
ROWS = [
    (412800000008192, 'has, comma', decimal.Decimal("27.50"), 3,
     dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, 'quote "inside" and\nline break', decimal.Decimal("-0.05"), None, None),
    (3, "", None, 0, dt.datetime(2024, 3, 31, 23, 59, 59)),
    (4, None, decimal.Decimal("1000000.00"), -7, dt.datetime(2024, 2, 29)),
    (5, " padded 区 ", decimal.Decimal("0.00"), 1, None),
]


def test_csv_text_and_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = export_csv(df, scratch_dir, "report", single_file=True)
    assert os.path.basename(path).startswith("report_")
    text = open(glob.glob(path + "/part-*.csv")[0], encoding="utf-8").read()
    assert text.startswith("id,name,price,qty,at\n")
    assert '"has, comma"' in text and '"quote ""inside"" and\nline break"' in text
    assert "\r" not in text
    back = read_csv_text(spark, path, df.columns).collect()
    got = {r.id: r for r in back}
    assert got["412800000008192"].price == "27.50"
    assert got["412800000008192"].at == "2024-01-02 03:04:05.123456"
    assert got["2"].name == 'quote "inside" and\nline break' and got["2"].qty is None
    assert got["3"].name == "" and got["4"].name is None
    assert got["5"].name == " padded 区 "


def test_group_export_each_id_once_per_group(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    groups = spark.createDataFrame([("a", 2), ("a", 2), ("b", 2), ("b", 3), ("c", 99)],
                                   "group_name string, id long")
    export_by_group(rows, groups, "id", scratch_dir + "/g")
    folders = sorted(os.path.basename(p) for p in glob.glob(scratch_dir + "/g/group_name=*"))
    assert folders == ["group_name=a", "group_name=b"]
    assert os.listdir(scratch_dir + "/g/group_name=a") == ["a.csv"]
    back = read_csv_typed(spark, scratch_dir + "/g", rows.schema)
    counts = {r.group_name: r["count"] for r in back.groupBy("group_name").count().collect()}
    assert counts == {"a": 1, "b": 2}


def test_workbook_codec_round_trip():
    rows = [[1, "x & <y>", 2.5, None, True], [10 ** 16, "", None, "z", False]]
    data = decode_workbook(encode_workbook(["a", "b", "c", "d", "e"], rows))
    assert data[0] == ["a", "b", "c", "d", "e"]
    assert data[1] == ["1", "x & <y>", "2.5", None, True]
    assert data[2][0] == str(10 ** 16) and data[2][3] == "z"


def test_workbook_folder_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    manifest = write_workbooks(df, scratch_dir + "/wb", "rows").collect()
    assert sum(r.rows for r in manifest) == len(ROWS)
    back = ingest_workbooks(spark, scratch_dir + "/wb", df.schema, scratch_dir + "/t")
    got = {r.id: tuple(r) for r in back.collect()}
    want = {r[0]: r for r in ROWS}
    assert got == want


def test_workbook_date_serials(spark):
    from tillbook.sinks.workbook import typed_columns
    cells = spark.createDataFrame(
        [("p", 1, {"at": "45292.5", "day": "45292"}), ("p", 2, {"at": "2024-01-01 03:00:00",
                                                                "day": "2024-01-02"})],
        "path string, record_no long, cells map<string,string>")
    schema = spark.createDataFrame([], "at timestamp_ntz, day date").schema
    rows = {r.record_no: r for r in typed_columns(cells, schema).collect()}
    assert rows[1].at == dt.datetime(2024, 1, 1, 12, 0) and rows[1].day == dt.date(2024, 1, 1)
    assert rows[2].at == dt.datetime(2024, 1, 1, 3, 0) and rows[2].day == dt.date(2024, 1, 2)


def test_large_group_is_one_file(spark, scratch_dir):
    rows = spark.range(0, 5000, numPartitions=6).selectExpr("id", "concat('line\\n', id) AS note")
    groups = spark.range(5000).selectExpr("'big group' AS group_name", "id").union(
        spark.sql("SELECT 'small', 3L"))
    # tiny data would be merged into one partition, hence one part, otherwise
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        export_by_group(rows, groups, "id", scratch_dir + "/g")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [f for f in os.listdir(scratch_dir + "/g/group_name=big group") if f.endswith(".csv")] == ["big group.csv"]
    back = read_csv_typed(spark, scratch_dir + "/g", rows.schema)
    assert sorted(r.id for r in back.filter("group_name = 'big group'").collect()) == list(range(5000))
    assert back.filter("group_name = 'small'").first().note == "line\n3"


def test_workbook_keeps_special_characters():
    rows = [["a\r\nb", "bell \x07", "_x0007_ as text", "tab\t"]]
    assert decode_workbook(encode_workbook(list("abcd"), rows))[1] == rows[0]


def test_scratch_tables_are_removed_and_others_stay(spark, scratch_dir):
    import os

    from tillbook.sinks.tables import scratch_tables, write_table, write_version
    rows = spark.range(5)
    before = write_version(rows, "kept").inputFiles()[0]
    with scratch_tables(spark):
        inner = write_version(rows, "step")
        gone = inner.inputFiles()[0]
        kept = write_table(inner.where("id > 2"), scratch_dir + "/kept")
    assert kept.count() == 2
    assert os.path.exists(before.removeprefix("file://"))
    assert not os.path.exists(gone.removeprefix("file://"))
