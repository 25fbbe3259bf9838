import pytest
from pyspark.sql import functions as F

from tillbook.llm.sharding import assign_shards


def placed(spark, rows, shards=4):
    df = spark.createDataFrame(rows, "id long, key long, size long, shard string")
    return [r.asDict() for r in assign_shards(df, F.col("key"), F.col("size"), shards).collect()]


def loads(rows, shards=4):
    held = [0] * shards
    for r in rows:
        held[r["shard"]] += r["size"] or 0
    return held


def assert_gapless(rows, shards=4):
    for shard in range(shards):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_even_sizes_and_gapless_slots(spark):
    rows = placed(spark, [(i, i * 7919, 10 + i % 50, "old") for i in range(3000)])
    assert sorted(r["id"] for r in rows) == list(range(3000))
    assert_gapless(rows)
    held = loads(rows)
    assert max(held) - min(held) <= 60


def test_rows_of_a_key_share_a_shard_while_they_fit(spark):
    rows = placed(spark, [(i, i // 20 * 104729, 10, None) for i in range(2000)])
    shards = {}
    for r in rows:
        shards.setdefault(r["key"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    assert max(loads(rows)) - min(loads(rows)) <= 200


def test_a_hot_key_is_dealt_out(spark):
    rows = placed(spark, [(i, 5 if i % 2 else i, 10, None) for i in range(4000)])
    assert_gapless(rows)
    assert max(loads(rows)) < 1.1 * min(loads(rows))


@pytest.mark.parametrize("rows", [
    [], [(None, None, None, None)] * 5, [(1, 1, 0, None)] * 9, [(1, 2, 10 ** 9, None), (2, 3, 1, None)]])
def test_odd_rows(spark, rows):
    got = placed(spark, rows)
    assert len(got) == len(rows)
    assert_gapless(got)
