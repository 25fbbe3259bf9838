"""Relational building blocks shared by the reports.

All of them are plain DataFrame plans.  Per-key picks use ``max_by`` /
``min_by`` aggregates instead of windows: they aggregate partially on the
map side, so a hot key (one merchant holding a tenth of the rows) is
combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def order_key(order_by: str | Sequence[str]) -> Column:
    """A single comparable, never-NULL value for a (possibly multi-column)
    order.  NULLs sort before any value, as in Spark's ascending order, and
    a row with a NULL order value is still picked up by ``max_by`` and
    ``min_by`` (which skip NULL orderings)."""
    parts = []
    for c in _cols(order_by):
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def pick_per_key(df: DataFrame, keys: str | Sequence[str],
                 order_by: str | Sequence[str], latest: bool = True,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Whole row with the greatest (``latest``) or least order value per key.

    ``order_by`` must be a total order within a key; otherwise any of the
    tied rows may be returned.  NULL order values sort first.  Output
    columns keep the input order.
    """
    keys = _cols(keys)
    columns = list(columns) if columns is not None else df.columns
    carried = [c for c in columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    agg = df.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in carried]), order_key(order_by)).alias("_row"))
    return agg.select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k)
                        for k in columns])


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """Current version of each key: its row with the greatest order value."""
    return pick_per_key(df, keys, order_by, latest=True)


def first_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """First version of each key: its row with the least order value."""
    return pick_per_key(df, keys, order_by, latest=False)


def fold_joins(base: DataFrame,
               steps: Iterable[tuple[DataFrame, str | Sequence[str], str]]) -> DataFrame:
    """Join a list of ``(frame, keys, how)`` onto ``base`` left to right,
    as one lazy plan."""
    return functools.reduce(lambda acc, step: acc.join(step[0], _cols(step[1]), step[2]),
                            steps, base)


def child_counts(parent: DataFrame, child: DataFrame, parent_key: str,
                 child_key: str, measures: dict[str, Column],
                 zero_fill: Iterable[str] = ()) -> DataFrame:
    """Per-parent aggregates of child rows (a decorrelated correlated
    subquery): the child is aggregated once, then left-joined, and the
    named measures become 0 for parents without children."""
    agg = (child.groupBy(F.col(child_key).alias(parent_key))
           .agg(*[expr.alias(name) for name, expr in measures.items()]))
    out = parent.join(agg, parent_key, "left")
    fills = {name: F.coalesce(F.col(name), F.lit(0).cast(out.schema[name].dataType))
             for name in zero_fill}
    return out.withColumns(fills) if fills else out


def not_in_filter(df: DataFrame, column: str, subquery: DataFrame,
                  sub_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN ``subquery.sub_column``,
    with SQL three-valued logic:

    * a NULL in the subquery makes every test unknown, so no row passes;
    * a NULL in ``df`` passes only when the subquery is empty.

    Built as a shuffled anti join plus a one-row summary used as a scalar
    subquery, so the subquery side is never broadcast whole.
    """
    values = subquery.select(F.col(sub_column).alias("_v"))
    has_null = values.select(F.max(F.col("_v").isNull().cast("int"))).scalar()
    is_empty = ~values.exists()
    present = values.filter(F.col("_v").isNotNull()).distinct()
    kept = df.join(present, df[column] == present["_v"], "left_anti")
    return kept.filter(
        (F.coalesce(has_null, F.lit(0)) == 0)
        & (F.col(column).isNotNull() | is_empty))


def fill_nulls(df: DataFrame, value=0, keep: Iterable[str] = ()) -> DataFrame:
    """Replace NULL with ``value`` in every numeric column except ``keep``;
    no row is removed.  String, date and time columns are left alone."""
    keep = set(keep)
    numeric = [f.name for f in df.schema.fields
               if f.name not in keep and f.dataType.typeName() in
               ("byte", "short", "integer", "long", "float", "double", "decimal")]
    return df.na.fill(value, subset=numeric) if numeric else df


def status_sum(status: str, states: Sequence, amount: str) -> Column:
    """Sum of ``amount`` over rows whose status is in ``states``; buckets
    may overlap, unlike a pivot."""
    return F.sum(F.when(F.col(status).isin(list(states)), F.col(amount)))


def half_open(column: str, low=None, high=None) -> Column:
    """``low <= column < high``; either bound may be omitted."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) < F.lit(high))
    return cond


class AmbiguousLookup(ValueError):
    """A scalar lookup key matched more than one row."""


def scalar_lookup(df: DataFrame, dim: DataFrame, keys: dict[str, str],
                  value: Column | str, alias: str, check_unique: bool = True) -> DataFrame:
    """Add ``alias``: the dimension value whose key columns equal the row's
    (``{row_col: dim_col}``), NULL when absent.  Like a scalar subquery, a
    key with several dimension rows is an error (checked with one
    aggregate over the dimension, before the join)."""
    value = F.col(value) if isinstance(value, str) else value
    dim_keys = list(keys.values())
    if check_unique:
        clash = (dim.groupBy(*dim_keys).agg(F.count(F.lit(1)).alias("_n"))
                 .filter(F.col("_n") > 1).limit(1).collect())
        if clash:
            raise AmbiguousLookup(f"several rows for key {clash[0].asDict()}")
    renamed = dim.select(*[F.col(d).alias(f"_k_{r}") for r, d in keys.items()],
                         value.alias(alias))
    cond = None
    for r in keys:
        term = df[r] == renamed[f"_k_{r}"]
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_k_{r}" for r in keys])


def pair_label(df: DataFrame, dim: DataFrame, first: str, second: str, dim_key: str,
               dim_name: str, alias: str, sep: str = "--") -> DataFrame:
    """``name(first) || sep || name(second)`` from one dimension used in two
    roles (a province and a city from one area table): two left joins on
    the dimension key instead of a product of the dimension with itself.
    NULL when either part is unknown."""
    a = dim.select(F.col(dim_key).alias("_a_key"), F.col(dim_name).alias("_a_name"))
    b = dim.select(F.col(dim_key).alias("_b_key"), F.col(dim_name).alias("_b_name"))
    out = (df.join(a, df[first] == a["_a_key"], "left")
           .join(b, df[second] == b["_b_key"], "left"))
    return (out.withColumn(alias, F.concat("_a_name", F.lit(sep), "_b_name"))
            .drop("_a_key", "_a_name", "_b_key", "_b_name"))
