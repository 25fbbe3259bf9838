"""One CSV file cut at many places, against Python's csv module."""

import csv
import io
import random

import pytest
from tillbook.sources.large_csv import read_large_csv

SCHEMA = "id long, name string, price decimal(8,2), note string"


@pytest.fixture
def cut(spark):
    """Sets the size of the blocks in which files are read."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (size, 1))]
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def written(folder, rows, header=("name", "id", "note"), end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([header, *rows])
    path = f"{folder}/orders.csv"
    with open(path, "w", newline="") as file:
        file.write(out.getvalue().removesuffix("\n") + end)
    return path


def schema_of(spark):
    return spark.createDataFrame([], SCHEMA).schema


@pytest.mark.parametrize("seed", range(8))
def test_records_are_the_same_for_any_cut(spark, scratch_dir, cut, seed):
    rng = random.Random(seed)
    bits = ["a", " ", '"', ",", "\n", "\r\n", "é区", "\\", "name,id,note", "x" * 30, '"\n"', "\n\n"]
    rows = [("".join(rng.choices(bits, k=rng.randrange(6))), i, "".join(rng.choices(bits, k=rng.randrange(40))))
            for i in range(60)]
    path = written(scratch_dir, rows, end=rng.choice(["\n", ""]))
    want = sorted((i, name or None, None, note or None) for name, i, note in rows)
    for _ in range(3):
        cut(rng.randrange(20, 900))
        df = read_large_csv(spark, path, schema_of(spark))
        assert sorted(map(tuple, df.collect())) == want


def test_a_record_longer_than_blocks(spark, scratch_dir, cut):
    cut(64)
    note = 'line "quoted"\n' * 100
    path = written(scratch_dir, [("a", 1, note), ("b", 2, ""), ("c", 3, note)])
    got = read_large_csv(spark, path, schema_of(spark)).orderBy("id").collect()
    assert [(r.name, r.note) for r in got] == [("a", note), ("b", None), ("c", note)]
