"""Streaming jobs: split input in shuffled arrival order, stop and
restart, and compare with the rule applied to the whole table."""

import os

import pytest
from pyspark.sql import functions as F

from tillbook.streaming import day_totals, order_state
from tests.conftest import table_set
from tests.oracle import assert_same


def _split_into_files(spark, folder, target, parts=5):
    """Write shop_line_order as several files, rows in shuffled order."""
    orders = spark.read.parquet(folder + "/shop_line_order.parquet")
    shuffled = orders.withColumn("_p", (F.rand(7) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{target}/part{p}"
        shuffled.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return orders.schema, paths


def _stream_of(spark, schema, parts_dir):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(parts_dir))


def _copy(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.parquet(dst)


@pytest.mark.parametrize("tables", ["odd"])
def test_order_state_survives_restart(spark, tables, scratch_dir):
    folder = table_set(tables)
    schema, paths = _split_into_files(spark, folder, scratch_dir + "/split")
    arriving = scratch_dir + "/arriving"
    for p in paths[:2]:
        _copy(spark, p, arriving + "/" + p.rsplit("/", 1)[1])
    work = scratch_dir + "/state"
    order_state.run_order_state(spark, _stream_of(spark, schema, arriving),
                                work + "/table", work + "/ck")
    order_state.compact_state(spark, work + "/table", schema)
    for p in paths[2:]:
        _copy(spark, p, arriving + "/" + p.rsplit("/", 1)[1])
    out = order_state.run_order_state(spark, _stream_of(spark, schema, arriving),
                                      work + "/table", work + "/ck")
    assert_same(out, folder, day_totals.ORDER_CURRENT_STATE_SQL)


@pytest.mark.parametrize("tables", ["odd"])
def test_day_totals_follow_updates(spark, tables, scratch_dir):
    folder = table_set(tables)
    schema, paths = _split_into_files(spark, folder, scratch_dir + "/split")
    arriving = scratch_dir + "/arriving"
    for p in paths[:3]:
        _copy(spark, p, arriving + "/" + p.rsplit("/", 1)[1])
    work = scratch_dir + "/totals"
    day_totals.run_day_totals(spark, _stream_of(spark, schema, arriving),
                              work + "/results", work + "/ck")
    day_totals.compact_day_totals(spark, work + "/results")
    for p in paths[3:]:
        _copy(spark, p, arriving + "/" + p.rsplit("/", 1)[1])
    out = day_totals.run_day_totals(spark, _stream_of(spark, schema, arriving),
                                    work + "/results", work + "/ck")
    assert_same(out, folder, day_totals.MERCHANT_DAY_TOTALS_SQL)


def test_versions_are_compared_by_built_in_functions(spark, scratch_dir):
    def orders(*rows):  # id, merchant, cents paid, day of the update
        return spark.createDataFrame(rows, "line_order_id long, associator_id long, cents long, day int").selectExpr(
            "line_order_id", "associator_id", "1 AS order_status", "0 AS delete_flag",
            "CAST(cents / 100 AS decimal(18,2)) AS order_amount", "CAST(0 AS decimal(18,2)) AS pay_money",
            "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS payment_time",
            "CAST(make_date(2024, 1, day) AS timestamp_ntz) AS update_time")

    def changes(batch, batch_id):
        deltas = day_totals.order_deltas(spark, scratch_dir + "/orders", batch, batch_id)
        assert "Python" not in deltas._jdf.queryExecution().toString()
        return {r.associator_id: (r.d_count, r.d_amount) for r in day_totals.sum_deltas(deltas, drop_empty=False).collect()
                if r.d_count or r.d_amount}

    assert changes(orders((1, 7, 500, 5), (2, 7, 100, 5), (1, 8, 900, 4)), 0) == {7: (2, 600)}
    moved = orders((1, 8, 550, 6), (1, 7, 1, 2), (2, 7, 100, 5), (3, 9, 5, 1))
    for _ in range(2):  # the second time, the batch is replayed
        assert changes(moved, 1) == {7: (-1, -500), 8: (1, 550), 9: (1, 5)}
    assert changes(moved.limit(0), 2) == {}


def test_day_totals_of_no_orders(spark, scratch_dir):
    source = spark.read.parquet(table_set("sf0.001") + "/shop_line_order.parquet")
    source.limit(0).coalesce(1).write.parquet(scratch_dir + "/shop_line_order.parquet")
    assert day_totals.streaming_merchant_day_totals_job(spark, scratch_dir, scratch_dir + "/work").count() == 0


def test_jobs_on_table_file(spark):
    folder = table_set("sf0.01")
    assert_same(order_state.streaming_order_current_state_job(spark, folder), folder,
                day_totals.ORDER_CURRENT_STATE_SQL)
    assert_same(day_totals.streaming_merchant_day_totals_job(spark, folder), folder,
                day_totals.MERCHANT_DAY_TOTALS_SQL)


def test_table_stored_as_folder_and_repeated_compaction(spark, scratch_dir):
    folder = scratch_dir + "/tables"
    source = spark.read.parquet(table_set("sf0.001") + "/shop_line_order.parquet").limit(300)
    source.repartition(3).write.parquet(folder + "/shop_line_order.parquet")
    work = scratch_dir + "/work"
    current = order_state.streaming_order_current_state_job(spark, folder, work)
    expected = sorted(r[0] for r in current.select("line_order_id").collect())
    assert expected == sorted(r[0] for r in source.select("line_order_id").distinct().collect())
    upto = order_state.compact_state(spark, work + "/table", source.schema)
    assert order_state.compact_state(spark, work + "/table", source.schema) == upto
    # a snapshot without its success marker is what an interrupted compaction leaves
    os.remove(f"{work}/table/snapshot/upto={upto}/_SUCCESS")
    assert order_state.compact_state(spark, work + "/table", source.schema) == upto
    again = order_state.read_current_state(spark, work + "/table", source.schema)
    assert sorted(r[0] for r in again.select("line_order_id").collect()) == expected
