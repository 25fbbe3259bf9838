"""Running generated statements against a live database.

Each partition opens its own connection (through a picklable
``connect()`` callable returning a DB-API connection), executes its
statements in order, commits every ``commit_every`` statements and, on
the first error, rolls back the open batch and stops that partition (one
partition gives a fully serial run that stops at the first error).  It
returns one row per partition: statements executed and committed, and
the error if any.  A retried task replays its committed batches, so the
statements must be idempotent (an ``UPDATE ... SET x = constant`` is);
spread them over partitions by key so that no two connections touch the
same rows, and cap the partition count to what the database accepts.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

DEFAULT_COMMIT_EVERY = 10_000

RESULT_DDL = ("partition int, executed bigint, committed bigint, failed_statement string, "
              "error string")


def apply_statements(statements: DataFrame, connect: Callable, column: str = "execute_sql",
                     commit_every: int = DEFAULT_COMMIT_EVERY,
                     partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Execute ``statements[column]`` per partition; lazy, returns the
    per-partition outcome (evaluate it to run the statements)."""
    if partitions:
        statements = (statements.repartition(partitions, key) if key
                      else statements.repartition(partitions))
    if key:
        statements = statements.sortWithinPartitions(key)
    source = statements.select(column)

    def run(batches):
        import pyspark
        ctx = pyspark.TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        conn = connect()
        executed = committed = pending = 0
        failed, error = None, None
        try:
            cursor = conn.cursor()
            for batch in batches:
                for stmt in batch.column(0).to_pylist():
                    if stmt is None:
                        continue
                    try:
                        cursor.execute(stmt)
                    except Exception as exc:
                        conn.rollback()
                        failed, error = stmt, f"{type(exc).__name__}: {exc}"
                        break
                    executed += 1
                    pending += 1
                    if pending >= commit_every:
                        conn.commit()
                        committed += pending
                        pending = 0
                if error:
                    break
            if not error and pending:
                conn.commit()
                committed += pending
        finally:
            conn.close()
        yield pa.RecordBatch.from_pydict(
            {"partition": [part], "executed": [executed], "committed": [committed],
             "failed_statement": [failed], "error": [error]},
            schema=pa.schema([("partition", pa.int32()), ("executed", pa.int64()),
                              ("committed", pa.int64()), ("failed_statement", pa.string()),
                              ("error", pa.string())]))

    return source.mapInArrow(run, RESULT_DDL)


class SqliteConnector:
    """Picklable ``connect()`` for a SQLite database file (for local runs
    and tests; any DB-API driver works the same way)."""

    def __init__(self, path: str, timeout: float = 60.0):
        self.path, self.timeout = path, timeout

    def __call__(self):
        import sqlite3
        return sqlite3.connect(self.path, timeout=self.timeout)


def execute_statements(statements: DataFrame, connect: Callable, manifest_path: str,
                       **options) -> DataFrame:
    """Run the statements once (see :func:`apply_statements`), write the
    per-partition outcome to ``manifest_path`` and return it read back, so
    that looking at the result does not run the statements again."""
    apply_statements(statements, connect, **options).write.parquet(manifest_path)
    return statements.sparkSession.read.parquet(manifest_path)
