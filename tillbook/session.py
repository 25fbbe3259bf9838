"""Session construction and the shared output location.

Jobs that write tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster).  Each
run writes into a fresh sub-folder, so a run never touches what another
run wrote.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_OUTPUT_CONF = "tillbook.output.dir"


def build_session(master: str | None = None, app_name: str = "tillbook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE with skew-join
    handling, UTC session time zone, Arrow transfer, dynamic partition
    overwrite, RocksDB streaming state and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # large keyed streaming state (one entry per order) belongs in RocksDB
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    Order: the ``tillbook.output.dir`` setting, then the session's
    checkpoint folder.  Only a local-mode session without either gets a
    private temporary folder; a cluster session without a shared folder
    is an error, since executor-local folders would lose data.
    """
    explicit = spark.conf.get(_OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or tillbook.output.dir) to a shared folder")
        folder = tempfile.mkdtemp(prefix="tillbook-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    folder = folder.rstrip("/") + "/tillbook"
    spark.conf.set(_OUTPUT_CONF, folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_timestamp() -> str:
    """Timestamp used in exported file names."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
