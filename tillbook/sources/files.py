"""Delimited text files appended to a table by column name.

The reader honours the field separator, record separator, quote and
escape options, and multi-line quoted fields; the header row names a
subset of the target's columns.  Values are read as text and cast to the
target types, so nothing is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.mutations import align_by_name


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   line_sep: str | None = None, quote: str = '"', escape: str = '"',
                   multi_line: bool = True, encoding: str = "UTF-8",
                   header: bool = True) -> DataFrame:
    """Every column as text, names from the header row."""
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", quote).option("escape", escape)
              .option("multiLine", multi_line).option("encoding", encoding)
              .option("inferSchema", False).option("enforceSchema", False))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


def append_file_by_name(spark: SparkSession, path: str, target_schema, table_path: str,
                        defaults: dict | None = None, **options) -> DataFrame:
    """Append a delimited file to the Parquet table at ``table_path`` by
    column name; returns the table."""
    rows = align_by_name(read_delimited(spark, path, **options), target_schema, defaults)
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(target_schema).parquet(table_path)
