"""The manifest against one built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillbook.llm.manifest import addresses, audit_copy


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i:i + 3])) for i in range(0, len(last), 3)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        first = at // 3 * 3
        yield "".join(level[first:at]), "".join(level[at + 1:first + 3])
        at //= 3


def model(rows):
    groups = {}
    for i, source, text, copy in rows:
        groups.setdefault(source, []).append((i is not None, i or 0, leaf(i, source, text), leaf(i, source, copy)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([d for *_, d, _ in sorted(groups[name])]) for name in names}
    top = tree([trees[name][-1][0] for name in names])
    for k, name in enumerate(names):
        for at, (known, i, digest, copy) in enumerate(sorted(groups[name])):
            path = [*siblings(trees[name], at), *siblings(top, k)]
            for left, right in path:
                copy = sha(left + copy + right)
            yield (i if known else None, digest, trees[name][-1][0], top[-1][0],
                   sha("".join(a + b for a, b in path)), copy, copy == top[-1][0])


ROWS = ([(i, "a", f"text {i}", f"text {i}" if i % 4 else "changed") for i in range(100)]
        + [(7, None, None, None), (None, "é", "", ""), (None, "é", "x\n", "x"), (3, "", "", None)]
        + [(5, "copies", "same", "same")] * 4 + [(i, f"s{i}", "one", "one") for i in range(12)])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:28], []], ids=len)
@pytest.mark.parametrize("height", [1, 2, 7])
def test_same_as_model(spark, rows, height):
    df = spark.createDataFrame(rows, "id long, source string, text string, copy string").withColumn("block", F.lit("own"))
    got = audit_copy(df, "id", "source", ["id", "source", "text"], {"text": "copy"}, height)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(model(rows), key=str)


def test_addresses_store_lower_trees_in_one_piece():
    place = addresses(4)
    assert sorted(x for level in place for x in level.tolist()) == list(range(40))
    assert place[1].tolist() == [1, 2, 3]
    assert [place[2][0], *place[3][:3].tolist()] == [4, 5, 6, 7]
    assert [place[2][8], *place[3][24:].tolist()] == [36, 37, 38, 39]
