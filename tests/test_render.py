from tillbook.operators.render import render_bulk_upsert, render_updates


def test_updates_escape_values(spark):
    df = spark.createDataFrame([(1, "it's \\ ok", None)], "id long, name string, note string")
    sql = render_updates(df, "t", ["name", "note"], ["id"]).collect()[0].execute_sql
    assert sql == "UPDATE t SET name='it\\'s \\\\ ok', note=NULL WHERE id=1;"


def test_bulk_upsert_layout_grouping_and_empty(spark):
    df = spark.createDataFrame([(3, "c", 1), (1, "a'", 1), (2, None, 2)],
                               "id long, name string, shard int")
    out = {r.shard: r for r in render_bulk_upsert(
        df, "t", ["id", "name", "flag"], ["name"], "id", {"flag": "0"},
        group_by=["shard"]).collect()}
    assert out[1].row_count == 2
    assert out[1].statement.split("\n") == [
        "INSERT INTO t(id, name, flag) VALUES", "(1, 'a\\'', 0),", "(3, 'c', 0)",
        "ON DUPLICATE KEY UPDATE name = VALUES(name);"]
    assert "(2, NULL, 0)" in out[2].statement
    empty = render_bulk_upsert(df.limit(0), "t", ["id"], ["id"], "id")
    assert empty.count() == 0
