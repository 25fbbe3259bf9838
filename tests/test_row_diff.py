import random

import pytest

from tillbook.operators import row_diff

COLUMNS = "id long, a string, b int, c string"


def model(source, target):
    """Rows of one key are matched in the order of their values, nulls first."""
    def by_key(rows):
        out = {}
        for row in sorted(rows, key=lambda r: [(v is not None, v) for v in r]):
            out.setdefault(row[0], []).append(row)
        return out
    left, right = by_key(source), by_key(target)
    for key in left.keys() | right.keys():
        ours, theirs = left.get(key, []), right.get(key, [])
        for s, t in zip(ours, theirs):
            changed = [c for c, x, y in zip("abc", s[1:], t[1:]) if x != y]
            if changed:
                yield key, "changed", ",".join(changed)
        yield from [(key, "missing", None)] * (len(ours) - len(theirs))
        yield from [(key, "extra", None)] * (len(theirs) - len(ours))


def rows(seed):
    rng = random.Random(seed)
    keys = [rng.choice([None, rng.randrange(-20, 20), rng.randrange(10 ** 15)]) for _ in range(60)]
    return [(k, rng.choice([None, "", "x", " x"]), rng.choice([None, 0, 1]), rng.choice([None, "x"])) for k in keys]


@pytest.mark.parametrize("seed", range(4))
def test_same_as_model(spark, seed, monkeypatch):
    monkeypatch.setattr(row_diff, "RANGE_ROWS", seed)
    source = rows(seed)
    rng = random.Random(seed)
    target = [r if rng.random() < 0.8 else (r[0], r[3], r[2], r[1]) for r in source if rng.random() < 0.9] + rows(seed + 9)[:3]
    got = row_diff.row_diff(spark.createDataFrame(source, COLUMNS), spark.createDataFrame(target, COLUMNS), "id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(model(source, target), key=str)


@pytest.mark.parametrize("source,target", [([], []), ([], [(1, "a", 1, "c")]), ([(None, "a", 1, "c")], [])])
def test_empty_tables(spark, source, target):
    got = row_diff.row_diff(spark.createDataFrame(source, COLUMNS), spark.createDataFrame(target, COLUMNS), "id")
    assert list(map(tuple, got.collect())) == list(model(source, target))


def test_one_changed_row_leads_to_one_range(spark, monkeypatch):
    monkeypatch.setattr(row_diff, "RANGE_ROWS", 50)
    source = spark.range(200_000).selectExpr("id * 7 as id", "'a' as a")
    target = source.selectExpr("id", "if(id = 70007, 'b', a) as a")
    read = row_diff.differing_rows(source, target, "id")
    assert [df.count() <= 50 for df in read] == [True, True]
    assert [df.where("id = 70007").count() for df in read] == [1, 1]
    assert [tuple(r) for r in row_diff.row_diff(source, target, "id").collect()] == [(70007, "changed", "a")]


def test_swapped_nulls_are_a_difference(spark):
    left, right = ([(1, *values, 0)] for values in (("x", None), (None, "x")))
    schema = "id long, a string, c string, b int"
    got = row_diff.row_diff(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "id")
    assert got.first()["changed_columns"] == "a,c"
