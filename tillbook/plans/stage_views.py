"""Stage queries published as views in an order that works.

Stages may read one another.  Spark's parser tells which names a query reads,
and each stage is created after those.  One that can't run is reported and
takes only the stages that read it along.
"""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.relational import latest_per_key
from tillbook.operators.updates import relations
from tillbook.plans.scripts import extract_stage
from tillbook.sources.tables import register_views


def latest_stages(files: DataFrame) -> DataFrame:
    """``name, body`` of the stages in ``(file_id, modified_time, body)`` rows,
    names in lower case.  Of several files for one name the latest counts;
    files without a name or a query count for none."""
    stages = extract_stage(files.select(F.col("file_id").alias("path"), "body")).where("name <> '' AND body <> ''")
    dated = stages.withColumn("name", F.lower("name")).join(files.select(F.col("file_id").alias("path"), "modified_time"), "path")
    return latest_per_key(dated, "name", ["modified_time", "path"]).select("name", "body")


def _beneath(name: str, reads: dict[str, set[str]]) -> set[str]:
    """All stages that a stage reads, directly or through others."""
    found: set[str] = set()
    waiting = set(reads[name])
    while waiting:
        found |= waiting
        waiting = set().union(*(reads[n] for n in waiting)) - found
    return found


def _publish(session: SparkSession, name: str, body: str) -> int:
    """Create the view for this session and, as ``global_temp.<name>``, for all
    others; returns the number of its rows.  The query runs once, with all its
    columns, so one that fails on some row publishes nothing."""
    view, seen = session.sql(body), Observation()
    view.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    view.createOrReplaceTempView(name)
    view.createOrReplaceGlobalTempView(name)
    return seen.get["rows"]


def publish_stages(spark: SparkSession, stages: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Publish ``(name, body)`` stages over the tables (name to path) as views
    that other sessions query as ``global_temp.<name>``; returns ``name, status, level,
    row_num`` of each.

    ``status`` is ``cycle`` for a stage that reads itself, directly or through
    others, ``failed`` for one that can't run or reads a stage that isn't
    published, else ``ok``.  ``level`` is 0 for stages that read no other,
    else one more than the highest level read.  A stage hides a table of the same name.
    The stage list is small control text, read on the driver.
    """
    session = spark.newSession()   # without views that other jobs left
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    register_views({name: session.read.parquet(path) for name, path in tables.items()})
    bodies = {row["name"].lower(): row["body"].strip().removesuffix(";") for row in stages.toLocalIterator()}
    reads: dict[str, set[str]] = {}
    for name, body in bodies.items():
        try:
            reads[name] = relations(session, body) & bodies.keys()
        except Exception:   # not SQL, which running it reports
            reads[name] = set()
    cyclic = {name for name in bodies if name in _beneath(name, reads)}
    made = {name: ("cycle", None, None) for name in cyclic}
    for name in TopologicalSorter({n: r - cyclic for n, r in reads.items() if n not in cyclic}).static_order():
        made[name] = ("failed", None, None)
        if all(made[n][0] == "ok" for n in reads[name]):
            try:
                rows = _publish(session, name, bodies[name])
                made[name] = ("ok", max((made[n][1] + 1 for n in reads[name]), default=0), rows)
            except Exception:
                continue
    return spark.createDataFrame([(name, *made[name]) for name in sorted(made)],
                                 "name string, status string, level int, row_num long")
