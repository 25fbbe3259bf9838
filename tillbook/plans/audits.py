"""Migration audits: row counts per table and column widths.

Row counts of all tables of a database are one Spark job: a union of
one-row count aggregates (Parquet answers a bare count from footers).
Reconciliation joins the source and target counts.  The width audit
takes one pass per table, computing the largest UTF-8 byte length of
every audited column in the same aggregate, then unpivots.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.row_diff import row_diff
from tillbook.session import run_folder
from tillbook.sinks.workbook import write_workbooks
from tillbook.sources.tables import SHOP_TABLES, read_tables

# Declared byte widths of the audited text columns, per table.
DECLARED_WIDTHS = {
    "opt_associator": {"account_id": 32, "associator_name": 64, "my_terminal_code": 16,
                       "province_name": 32, "city_name": 32, "district_name": 16,
                       "remark": 2048},
    "pro_goods": {"name": 255, "article_no": 32},
    "easy_agent": {"nick": 32, "phone": 16, "guide_no": 8, "full_name": 64},
    "store_local_trade": {"guide_no": 8, "status": 32},
    "shop_line_order": {"order_no": 32, "buyer_remark": 1024},
}


def table_row_counts(tables: Mapping[str, DataFrame],
                     exclude: Iterable[str] = ()) -> DataFrame:
    """``table_name, row_count`` of every table except ``exclude``."""
    skip = set(exclude)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items() if name not in skip]
    return functools.reduce(DataFrame.unionByName, parts)


def reconcile_counts(source: DataFrame, target: DataFrame,
                     include_target_only: bool = False) -> DataFrame:
    """Compare two ``table_name, row_count`` sets: one row per source
    table (and, with ``include_target_only``, per target-only table),
    -1 for the side lacking the table, ``ok`` when the counts agree."""
    s = source.select("table_name", F.col("row_count").alias("source_count"))
    t = target.select("table_name", F.col("row_count").alias("target_count"))
    joined = s.join(t, "table_name", "full_outer" if include_target_only else "left")
    src = F.coalesce("source_count", F.lit(-1)).cast("bigint")
    dst = F.coalesce("target_count", F.lit(-1)).cast("bigint")
    return (joined.select("table_name", src.alias("source_count"), dst.alias("target_count"))
            .withColumn("status", F.when(F.col("source_count") == F.col("target_count"),
                                         F.lit("ok")).otherwise(F.lit("fail")))
            .orderBy("table_name"))


def migrated_rows(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, difference, changed_columns`` of every row that a
    migration lost, added or changed.  The first column of a table is its key."""
    parts = [row_diff(df, target[name], df.columns[0]).select(F.lit(name).alias("table_name"), "*")
             for name, df in source.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def column_widths(tables: Mapping[str, DataFrame],
                  declared: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """``table_name, column_name, declared_bytes, actual_bytes, over``.

    Per table one aggregate computes ``max(octet_length(c))`` for all its
    declared columns; a column the table lacks reports -1, a column
    without values NULL.
    """
    parts = []
    for table, widths in declared.items():
        df = tables.get(table)
        present = {c.lower(): c for c in df.columns} if df is not None else {}
        exprs = []
        for column in widths:
            if column.lower() in present:
                exprs.append(F.max(F.octet_length(F.col(present[column.lower()])))
                             .cast("bigint").alias(column))
            else:
                exprs.append(F.lit(-1).cast("bigint").alias(column))
        if df is None:
            agg = df_missing(tables, widths)
        else:
            agg = df.agg(*exprs)
        stack = ", ".join(f"'{c}', `{c}`" for c in widths)
        long = agg.selectExpr(f"stack({len(widths)}, {stack}) AS (column_name, actual_bytes)")
        decl = [F.struct(F.lit(c).alias("c"), F.lit(w).cast("bigint").alias("w"))
                for c, w in widths.items()]
        lookup = F.filter(F.array(*decl), lambda s: s["c"] == F.col("column_name"))[0]["w"]
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name",
                                 lookup.alias("declared_bytes"), "actual_bytes"))
    out = functools.reduce(DataFrame.unionByName, parts)
    return (out.withColumn("over", F.col("actual_bytes") > F.col("declared_bytes"))
            .orderBy("table_name", "column_name"))


def declared_widths(rows: DataFrame) -> dict[str, dict[str, int]]:
    """Declared widths from a ``table_name, column_name, declared_bytes``
    table (as a database's information schema lists them).  It holds one
    row per declared column, so it is read to the driver as audit
    metadata."""
    out: dict[str, dict[str, int]] = {}
    for row in rows.select("table_name", "column_name", "declared_bytes").toLocalIterator():
        out.setdefault(row.table_name, {})[row.column_name] = int(row.declared_bytes)
    return out


def df_missing(tables: Mapping[str, DataFrame], widths: Mapping[str, int]) -> DataFrame:
    """One row of -1 per column, for a table that does not exist."""
    any_df = next(iter(tables.values()))
    return any_df.sparkSession.range(1).select(
        *[F.lit(-1).cast("bigint").alias(c) for c in widths])


def export_widths_workbook(widths: DataFrame, folder: str) -> DataFrame:
    """Write the audit as a workbook; returns the export manifest."""
    return write_workbooks(widths.coalesce(1), folder, "column_width_audit")


# ---------------------------------------------------------------- jobs

def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_tables(spark, folder, SHOP_TABLES)
    return table_row_counts(tables, exclude=["landing_file"])


def reconcile_databases(source: Mapping[str, DataFrame], target: Mapping[str, DataFrame],
                        include_target_only: bool = False,
                        exclude: Iterable[str] = ()) -> DataFrame:
    """Count both databases independently and compare them per table."""
    return reconcile_counts(table_row_counts(source, exclude),
                            table_row_counts(target, exclude), include_target_only)


def column_width_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the declared widths, export them as a workbook, return them."""
    tables = read_tables(spark, folder, DECLARED_WIDTHS)
    widths = column_widths(tables, DECLARED_WIDTHS)
    path = run_folder(spark, "column_width_audit")
    widths.write.parquet(path + "/table")
    written = spark.read.parquet(path + "/table").orderBy("table_name", "column_name")
    export_widths_workbook(written, path + "/workbook").collect()
    return written


# ------------------------------------- expected results, as DuckDB SQL

def _count_union(names) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {n}"
        for n in names)


TABLE_ROW_COUNTS_SQL = _count_union(t for t in SHOP_TABLES if t != "landing_file")


def count_union_sql(names) -> str:
    """DuckDB query of ``table_name, row_count`` for the named tables."""
    return _count_union(names)

def _width_rows():
    rows = []
    for table, widths in DECLARED_WIDTHS.items():
        for column, width in widths.items():
            if table == "easy_agent" and column == "full_name":
                actual = "CAST(-1 AS BIGINT)"
            else:
                actual = f"(SELECT CAST(MAX(strlen({column})) AS BIGINT) " \
                         f"FROM {table})"
            rows.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                        f"CAST({width} AS BIGINT) AS declared_bytes, {actual} AS actual_bytes")
    return "\nUNION ALL ".join(rows)


COLUMN_WIDTH_AUDIT_SQL = f"""
SELECT table_name, column_name, declared_bytes, actual_bytes,
       actual_bytes > declared_bytes AS over
FROM ({_width_rows()}) ORDER BY table_name, column_name
"""
