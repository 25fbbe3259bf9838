"""Rows in which two copies of a table differ.

Both copies are summed up by a tree of key ranges: the number and the checksum
of the rows of each range, with ranges that differ split into smaller ones.
Only rows of ranges that still differ at the end are matched by key, so a few
changed rows in a large table cost little more than reading its checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 64
RANGE_ROWS = 50_000     # a range of fewer rows is not split
MAX_RANGES = 4096       # ranges that differ; beyond, all their rows are matched


def _row_hash(columns: list[str]) -> Column:
    """Depends on every value and on which of them are null."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns)


def _inside(df: DataFrame, number: Column, numbers: list[int], low: int, step: int, key: str) -> DataFrame:
    """Rows of the numbered ranges.  Their outer bounds reach the scan as well."""
    first, last = low + min(numbers) * step, low + (max(numbers) + 1) * step
    return df.filter((F.col(key) >= first) & (F.col(key) < last) & number.isin(numbers))


def differing_rows(source: DataFrame, target: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both tables cut down to the key ranges in which they differ.  ``key`` is
    a whole number; rows without one are always kept."""
    bounds = source.select(key).unionByName(target.select(key)).agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return source, target
    low, high = bounds
    step = (high - low) // FANOUT + 1
    kept = [source.filter(F.col(key).isNotNull()), target.filter(F.col(key).isNotNull())]
    while True:
        number = F.expr(f"(CAST(`{key}` AS DECIMAL(20,0)) - {low}) div {step}")
        sums = [df.groupBy(number.alias("range")).agg(
            F.count("*").alias(f"n{i}"), F.sum(_row_hash(source.columns).cast("decimal(38,0)")).alias(f"sum{i}"))
            for i, df in enumerate(kept)]
        wrong = sums[0].join(sums[1], "range", "full_outer").filter(
            ~(F.col("n0").eqNullSafe(F.col("n1")) & F.col("sum0").eqNullSafe(F.col("sum1"))))
        found = wrong.select("range", F.greatest("n0", "n1")).limit(MAX_RANGES + 1).collect()
        if len(found) > MAX_RANGES:
            break
        if not found:
            kept = [df.filter(F.lit(False)) for df in kept]
            break
        kept = [_inside(df, number, [r[0] for r in found], low, step, key) for df in kept]
        if step == 1 or len(found) > MAX_RANGES // FANOUT or max(r[1] for r in found) <= RANGE_ROWS:
            break
        step = -(-step // FANOUT)
    return tuple(part.unionByName(df.filter(F.col(key).isNull())) for part, df in zip(kept, (source, target)))


def row_diff(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """``row_key, difference, changed_columns`` of each row that differs.

    ``missing`` rows stand only in the source and ``extra`` ones only in the
    target; ``changed`` ones name the columns that differ, in the source's
    order.  Null equals null alone.  Rows that share a key are matched in the
    order of their values, each to one of the other side.
    """
    columns = source.columns
    sides = []
    for side, df in zip("st", differing_rows(source, target, key)):
        turn = F.row_number().over(Window.partitionBy(key).orderBy(*[c for c in columns if c != key]))
        sides.append(df.select(F.col(key).alias("row_key"), turn.alias("turn"), F.struct(*columns).alias(side)))
    same_row = sides[0]["row_key"].eqNullSafe(sides[1]["row_key"]) & (sides[0]["turn"] == sides[1]["turn"])
    changed = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in columns if c != key]
    difference = F.when(F.col("t").isNull(), "missing").when(F.col("s").isNull(), "extra").otherwise("changed")
    return (sides[0].join(sides[1], same_row, "full_outer")
            .select(F.coalesce(sides[0]["row_key"], sides[1]["row_key"]).alias("row_key"), difference.alias("difference"),
                    F.when(F.col("s").isNotNull() & F.col("t").isNotNull(), F.concat_ws(",", *changed)).alias("changed_columns"))
            .filter("changed_columns is null or changed_columns <> ''"))
