"""Rendering rows as SQL statements for a live database.

Values become SQL literals with quotes and backslashes escaped and NULL
as the keyword, so rendered statements are valid for any value.  One
statement per row stays fully parallel; a multi-row statement gathers
its tuples in one task, so callers group rows (per shard, per batch) to
bound each statement.  Empty input renders nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillbook.functions.scalar import sql_number, sql_string


def sql_literal(df: DataFrame, column: str, quote: str = "'") -> Column:
    """The column's values as SQL literals: numbers plain, everything else
    quoted and escaped, NULL as the keyword."""
    if isinstance(df.schema[column].dataType, NumericType):
        return sql_number(column)
    return sql_string(column, quote)


def render_updates(df: DataFrame, table: str, set_columns: Sequence[str],
                   key_columns: Sequence[str], quote: str = "'",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``execute_sql``: one ``UPDATE table SET c=v, ... WHERE k=v AND
    ...;`` per row, next to the key columns and the ``keep`` columns."""
    parts = [F.lit(f"UPDATE {table} SET ")]
    for i, c in enumerate(set_columns):
        parts += [F.lit(("" if i == 0 else ", ") + f"{c}="), sql_literal(df, c, quote)]
    for i, k in enumerate(key_columns):
        parts += [F.lit((" WHERE " if i == 0 else " AND ") + f"{k}="), sql_literal(df, k, quote)]
    parts.append(F.lit(";"))
    return df.select(*key_columns, *keep, F.concat(*parts).alias("execute_sql"))


def render_bulk_upsert(df: DataFrame, table: str, columns: Sequence[str],
                       update_columns: Sequence[str], order_by: str,
                       filler: Mapping[str, str] | None = None,
                       group_by: Sequence[str] = (), quote: str = "'") -> DataFrame:
    """Multi-row ``INSERT INTO table(columns) VALUES ... ON DUPLICATE KEY
    UPDATE c = VALUES(c), ...;`` statements, tuples in ``order_by`` order,
    one statement per ``group_by`` value (one for all rows without it).

    ``columns`` lists the target columns in order; those in ``filler`` take
    that SQL text as a constant, the rest come from ``df``.  Layout: the
    INSERT line, one tuple per line separated by ``,``, then the update
    clause."""
    filler = dict(filler or {})
    values = []
    for i, c in enumerate(columns):
        values += [F.lit(", " if i else "")] + \
            [F.lit(filler[c]) if c in filler else sql_literal(df, c, quote)]
    line = F.concat(F.lit("("), *values, F.lit(")"))
    rows = df.select(*group_by, F.struct(F.col(order_by).alias("k"), line.alias("line")).alias("t"))
    head = f"INSERT INTO {table}(" + ", ".join(columns) + ") VALUES\n"
    tail = "\nON DUPLICATE KEY UPDATE " + \
        ", ".join(f"{c} = VALUES({c})" for c in update_columns) + ";"
    grouped = rows.groupBy(*group_by).agg(F.count(F.lit(1)).alias("row_count"),
                                          F.collect_list("t").alias("tuples"))
    ordered = F.transform(F.array_sort("tuples"), lambda t: t["line"])
    statement = F.concat(F.lit(head), F.array_join(ordered, ",\n"), F.lit(tail))
    return grouped.filter(F.col("row_count") > 0).select(*group_by, "row_count",
                                                         statement.alias("statement"))
