import random

from tests.conftest import table_set
from tillbook.plans.slices import merchant_slice_plan_job, plan_slices


def check(ranges, ids):
    """Ranges join up, hold all ids, and only one of a single id exceeds twice the mean."""
    assert [r.slice_no for r in ranges] == list(range(1, len(ranges) + 1)) and len(ranges) <= 10
    assert ranges[0].start_id <= min(ids) and ranges[-1].end_id > max(ids)
    assert all(a.end_id == b.start_id for a, b in zip(ranges, ranges[1:]))
    for r in ranges:
        held = [i for i in ids if r.start_id <= i < r.end_id]
        assert r.row_num == len(held) > 0
        assert len(held) * 10 <= 2 * len(ids) or len(set(held)) == 1


def test_dense_regions_and_hot_ids(spark):
    pick = random.Random(4)
    tables = [
        [pick.randrange(100) for _ in range(300)] + [10 ** 12 + pick.randrange(10 ** 9) for _ in range(40)],
        [7] * 200 + [8] * 150 + list(range(100, 130)),
        [-5, -5, 3],
        [1] * 19 + [2] * 19 + [3] * 19 + list(range(10, 53)),
    ]
    for ids in tables:
        rows = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id long")
        check(plan_slices(rows, "id").orderBy("slice_no").collect(), ids)


def test_no_ids(spark):
    assert plan_slices(spark.createDataFrame([(None,)], "id long"), "id").collect() == []


def test_order_extract(spark):
    for tables in ("sf0.01", "odd"):
        folder = table_set(tables)
        ids = [r[0] for r in spark.read.parquet(f"{folder}/shop_line_order.parquet").select("associator_id").collect()]
        check(merchant_slice_plan_job(spark, folder).orderBy("slice_no").collect(), [i for i in ids if i is not None])
