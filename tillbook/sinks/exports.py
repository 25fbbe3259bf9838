"""Report exports: CSV under a timestamped name, one file per id group.

CSV follows RFC 4180: UTF-8, comma separated, LF line ends, a header row,
fields holding a comma, quote or line break double-quoted with quotes
doubled, NULL as an empty field and no index column.  Timestamps keep
their microseconds.

A group export scans the data once and joins it to the distinct
``(group, id)`` pairs, then writes one file per group, instead of running
one query per group.  Any failed task fails the whole write,
so a group never silently goes missing.
"""

from __future__ import annotations

import csv
import io
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_folder, run_timestamp
from tillbook.sinks.workbook import file_system

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true", "sep": ",", "lineSep": "\n", "quote": '"', "escape": '"',
    "encoding": "UTF-8", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT,
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, folder: str, name: str,
               single_file: bool = False) -> str:
    """Write ``df`` as CSV under ``<folder>/<name>_<timestamp>``; returns
    that path.  ``single_file`` writes one part (for small reports)."""
    path = f"{folder.rstrip('/')}/{name}_{run_timestamp()}"
    out = df.coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS).csv(path)
    return path


# Marks a quoted empty field while reading, so that it comes back as an
# empty string while an unquoted empty field comes back as NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _EMPTY_MARK).schema(schema).csv(path))
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        .alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text."""
    return _read(spark, path, ", ".join(f"`{c}` string" for c in columns))


def read_csv_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back in ``schema`` (partition folders add columns)."""
    return _read(spark, path, schema)


def export_by_group(rows: DataFrame, groups: DataFrame, key: str, folder: str,
                    group_col: str = "group_name", id_col: str = "id") -> str:
    """Write the rows of each named id list to its own file
    ``<folder>/<group_col>=<name>/<name>.csv``.

    ``groups`` holds ``(group_col, id_col)`` and may list an id in several
    groups or twice in one; each group gets the id's rows once.  A group
    without rows has no file.  Many tasks write a large group's rows, and one
    then joins their parts byte by byte, so no task holds a group in memory.
    """
    spark = rows.sparkSession
    pairs = groups.select(group_col, F.col(id_col).alias(key)).distinct()
    joined = pairs.join(rows, key, "inner").select(group_col, *rows.columns)
    parts = run_folder(spark, "group_parts")
    (joined.hint("rebalance", F.col(group_col)).write.mode("append")
     .options(**CSV_OPTIONS | {"header": "false"}).partitionBy(group_col).csv(parts))

    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    place = F.split("path", "/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(parts)
             .groupBy(F.element_at(place, -2).alias("group"))
             .agg(F.sort_array(F.collect_list(F.element_at(place, -1))).alias("names"))
             .repartition(spark.sparkContext.defaultParallelism, "group"))
    files.mapInArrow(_joiner(parts, folder.rstrip("/"), header.getvalue().encode()), "file string").collect()
    store, at = file_system(parts)
    store.delete_dir(at)
    return folder


def _joiner(parts: str, folder: str, header: bytes):
    """Task that joins each group's parts into one file, which gets its name
    when it is complete."""
    def join(batches):
        source, source_at = file_system(parts)
        target, target_at = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                group = row["group"]
                own = f"{target_at}/{group}"
                target.create_dir(own, recursive=True)
                unfinished = f"{own}/.{uuid.uuid4().hex}.tmp"
                with target.open_output_stream(unfinished) as out:
                    out.write(header)
                    for name in row["names"]:
                        with source.open_input_stream(f"{source_at}/{group}/{name}") as part:
                            while data := part.read(1 << 20):
                                out.write(data)
                target.move(unfinished, f"{own}/{group.partition('=')[2]}.csv")
                yield pa.RecordBatch.from_pydict({"file": [group]})
    return join
