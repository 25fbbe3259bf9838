"""Writing tables and text files.

Each write goes to a folder the caller names (or a fresh run folder under
the shared output root) and the written data is read back, so a job's
result is what actually landed on storage.  Writing also cuts the
lineage: later steps read the files instead of recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def write_version(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table version in a fresh run folder."""
    path = run_folder(df.sparkSession, job)
    for made in _scratch:
        made.append(path)
    return write_table(df, path, partition_by=partition_by)


_scratch: list[list[str]] = []


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Table versions written inside the block are removed at its end.  What
    is needed longer has to be written with ``write_table``."""
    made: list[str] = []
    _scratch.append(made)
    try:
        yield
    finally:
        _scratch.remove(made)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_text(df: DataFrame, path: str, column: str,
               partition_by: list[str] | None = None) -> str:
    """Write one string column as text, one value per line (a value may
    itself span lines).  Returns the folder."""
    cols = [column] + list(partition_by or [])
    writer = df.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` as one row ``(value, path)``."""
    return (spark.read.option("recursiveFileLookup", True)
            .text(path, wholetext=True)
            .select("value", F.col("_metadata.file_path").alias("path")))


def insert_by_position(df: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT * FROM df``: append to a catalog table
    matching columns by position, as the table defines them."""
    df.write.insertInto(table)
