"""References between tables: rows that point nowhere.

Every table is read once.  Each row gives its own key and the keys it refers
to, and one shuffle brings all mentions of a key together, counted before they
travel, so that neither a popular key nor many empty ones gather in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.tables import read_tables

# (table, column, parent); a column refers to the first column of its parent.
SHOP_REFERENCES = (
    ("shop_line_order", "associator_id", "opt_associator"),
    ("settle_sheet_item", "associator_id", "opt_associator"),
    ("opt_my_member", "bind_ass_id", "opt_associator"),
    ("ord_order", "buyer_id", "easy_agent"),
    ("store_local_trade", "easy_agent_id", "easy_agent"),
    ("store_self_trade", "easy_agent_id", "easy_agent"),
    ("ord_order_goods_sku", "order_id", "ord_order"),
    ("ord_order_goods_sku", "goods_id", "pro_goods"),
    ("ord_order_goods_sku", "sku_id", "pro_goods_sku"),
    ("pro_goods_sku", "goods_id", "pro_goods"),
    ("ord_after_sale_sku", "order_goods_sku_id", "ord_order_goods_sku"),
    ("store_local_order", "store_trade_id", "store_local_trade"),
    ("store_self_back_money", "trade_id", "store_self_trade"),
)


def reference_audit(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``table_name, column_name, parent_table, row_count, null_count,
    orphan_count, orphan_keys`` for each reference.

    An orphan is a row whose value no parent row has, and ``orphan_keys``
    counts the different values of orphans.  Repeated rows count each time.
    """
    parents = list(dict.fromkeys(parent for *_, parent in references))
    # references to one parent are told apart by their turn; its own keys have turn -1
    turns = {ref: [r for r in references if r[2] == ref[2]].index(ref) for ref in references}
    most = max(turns.values()) + 1
    mentions = []
    for name, df in tables.items():
        held = [F.struct(F.lit(parents.index(parent)).alias("parent"), F.lit(turns[name, column, parent]).alias("turn"),
                         F.col(column).cast("long").alias("value")) for table, column, parent in references if table == name]
        if name in parents:
            held.append(F.struct(F.lit(parents.index(name)).alias("parent"), F.lit(-1).alias("turn"),
                                 F.col(df.columns[0]).cast("long").alias("value")))
        if held:
            mentions.append(df.select(F.inline(F.array(*held))))
    by_value = functools.reduce(DataFrame.union, mentions).groupBy("parent", "value").agg(
        F.max(F.col("turn") == -1).alias("known"), *[F.count_if(F.col("turn") == k).alias(f"n{k}") for k in range(most)])
    per_turn = F.array(*[F.struct(F.lit(k).alias("turn"), F.col(f"n{k}").alias("n")) for k in range(most)])
    orphan = F.col("value").isNotNull() & ~F.col("known") & (F.col("n") > 0)
    counts = by_value.select("parent", "value", "known", F.inline(per_turn)).groupBy("parent", "turn").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_count"), F.count_if(orphan).alias("orphan_keys"))
    spark = counts.sparkSession
    named = spark.createDataFrame([(*ref, parents.index(ref[2]), turns[ref]) for ref in references],
                                  "table_name string, column_name string, parent_table string, parent int, turn int")
    return named.join(counts, ["parent", "turn"], "left").select(
        "table_name", "column_name", "parent_table",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "orphan_count", "orphan_keys")])


def reference_integrity_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The references between the extracted shop tables."""
    names = dict.fromkeys(x for table, _, parent in SHOP_REFERENCES for x in (table, parent))
    return reference_audit(read_tables(spark, folder, names), SHOP_REFERENCES)


# ------------------------------------- expected results, as DuckDB SQL

_FIRST_COLUMNS = {"opt_associator": "associator_id", "easy_agent": "easy_agent_id", "ord_order": "order_id",
                  "pro_goods": "goods_id", "pro_goods_sku": "sku_id", "ord_order_goods_sku": "order_goods_sku_id",
                  "store_local_trade": "store_trade_id", "store_self_trade": "trade_id"}

REFERENCE_INTEGRITY_SQL = "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, COUNT(*) AS row_count,
       COUNT(*) - COUNT(c.{column}) AS null_count, COUNT(c.{column}) FILTER (p.k IS NULL) AS orphan_count,
       COUNT(DISTINCT c.{column}) FILTER (p.k IS NULL) AS orphan_keys
FROM {table} c LEFT JOIN (SELECT DISTINCT {_FIRST_COLUMNS[parent]} AS k FROM {parent}) p ON p.k = c.{column}"""
                                              for table, column, parent in SHOP_REFERENCES)
