"""Relational databases over JDBC.

* :func:`query_scan` loads a query result (the database filters and
  aggregates, Spark receives the rows).
* :func:`id_range_scan` reads a table in parallel, one half-open id
  range per partition.  Spark's ``lowerBound``/``upperBound`` only split
  the work; they do not filter, so the range predicate is applied as well
  and reaches the database as a pushed-down filter.
* :func:`id_bounds` asks the database for the id range and row count, to
  size the partitions.

Any JDBC driver on the classpath works (MySQL with ``com.mysql.cj``
drivers, for instance); the tests use the embedded Derby that ships with
Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.mutations import align_by_name


def query_scan(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``query`` as a DataFrame."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**(properties or {})).load())


def id_bounds(spark: SparkSession, url: str, table: str, column: str,
              properties: dict[str, str] | None = None) -> tuple:
    """``(min, max, count)`` of ``column`` in ``table``, computed by the
    database in one query."""
    row = query_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, "
                                 f"COUNT(*) AS n FROM {table}", properties).collect()[0]
    return row[0], row[1], row[2]


def id_range_scan(spark: SparkSession, url: str, table: str, column: str, low: int,
                  high: int, num_partitions: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Rows with ``low <= column < high``, read by ``num_partitions``
    parallel range queries."""
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", column).option("lowerBound", low)
          .option("upperBound", high).option("numPartitions", num_partitions)
          .options(**(properties or {})).load())
    key = [c for c in df.columns if c.lower() == column.lower()][0]
    return df.filter((F.col(key) >= low) & (F.col(key) < high))


def append_by_name(spark: SparkSession, df: DataFrame, url: str, table: str,
                   batch_size: int = 10_000, defaults: dict | None = None,
                   properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to an existing JDBC table matching columns by name
    (case ignored); columns the input lacks take ``defaults`` or NULL, a
    column the table lacks is an error."""
    target = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})).load())
    aligned = align_by_name(df, target.schema, defaults)
    (aligned.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**(properties or {})).mode("append").save())
