"""A stored table that batches are merged into without rewriting all of it.

A merge writes one part with the new state of the keys that the batch touches,
in buckets by a hash of the key, then a manifest that lists the parts of every
bucket.  Of a key's rows the one in the newest part counts.  The manifest appears
at once, so readers see the table either before or after a batch, and a merge that
was stopped changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A batch of up to so many keys is sent to all tasks, which look for them among the stored rows.
LOOKUP_KEYS = 2_000_000
# A table of more parts is written anew as one part by the next merge.
MOST_PARTS = 200


class KeyedTable:
    """The table at ``path``, which starts empty.  Manifests stay, so earlier
    states can still be read; all calls must use the same number of buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, list(keys), buckets

    def _file(self, name: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifests/{name}")
        return file, file.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def manifest(self) -> dict:
        """The latest finished state: ``version``, ``folders`` with the parts of
        every bucket, and the ``log`` of all merges."""
        folder, store = self._file("")
        names = [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []
        names = sorted(n for n in names if n.endswith(".json"))
        if not names:
            return {"version": 0, "folders": {}, "log": []}
        stream = store.open(self._file(names[-1])[0])
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def _publish(self, manifest: dict) -> None:
        target, store = self._file(f"{manifest['version']:08d}.json")
        part, _ = self._file(f"{uuid.uuid4().hex}.tmp")
        out = store.create(part)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        if store.exists(target) or not store.rename(part, target):
            raise RuntimeError(f"version {manifest['version']} of {self.path} was published by another merge")

    def _versions(self, only: set[int] | None = None) -> DataFrame | None:
        """Stored rows, superseded ones included, with their ``_part``; None if there are none."""
        folders = self.manifest()["folders"]
        parts = sorted({part for bucket, used in folders.items() if only is None or int(bucket) in only for part in used})
        if not parts:
            return None
        schema = StructType([*self.schema.fields]).add("_part", "string").add("_bucket", "integer")
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(
            *[f"{self.path}/data/_part={part}" for part in parts])
        return (rows if only is None else rows.where(F.col("_bucket").isin(sorted(only)))).drop("_bucket")

    def _newest(self, versions: DataFrame) -> DataFrame:
        """Each key's row in its newest part.  Rows without a key all stay."""
        others = [c for c in self.schema.names if c not in self.keys]
        newest = versions.where(~self._no_key()).groupBy(*self.keys).agg(F.max_by(F.struct(*others), "_part").alias("_row"))
        return newest.select(*[F.col(c if c in self.keys else f"_row.{c}").alias(c) for c in self.schema.names]).unionByName(
            versions.where(self._no_key()).select(*self.schema.names))

    def read(self) -> DataFrame:
        """The table as the last finished merge left it."""
        versions = self._versions()
        return self.spark.createDataFrame([], self.schema) if versions is None else self._newest(versions)

    def _no_key(self) -> Column:
        return F.greatest(*[F.col(k).isNull() for k in self.keys], F.lit(False))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, *batch: str) -> DataFrame:
        """``bucket, rows, keys, inserted`` of the buckets that rows fall into:
        their number, that of their keys, and of those not stored before.  With
        ``batch`` columns, of many batches at once that are merged in this order."""
        keyed = rows.select(*batch, *self.keys).repartition(*self.keys).groupBy(*batch, *self.keys).agg(F.count("*").alias("rows"))
        first = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*batch)) == 1 if batch else F.lit(True)
        keyed = keyed.withColumn("new", first)
        versions = self._versions()
        if versions is not None:
            stored = versions.select(*self.keys).distinct().withColumn("stored", F.lit(True))
            keyed = keyed.join(stored, self.keys, "left").withColumn("new", F.col("new") & F.col("stored").isNull())
        return keyed.groupBy(*batch, self._bucket().alias("bucket")).agg(
            F.sum("rows").alias("rows"), F.sum(F.when(self._no_key(), F.col("rows")).otherwise(1)).alias("keys"),
            F.sum(F.when(self._no_key(), F.col("rows")).otherwise(F.col("new").cast("long"))).alias("inserted"))

    def _write(self, rows: DataFrame, version: int) -> str:
        part = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_bucket", self._bucket()).write.partitionBy("_bucket").parquet(f"{self.path}/data/_part={part}")
        return part

    def compact(self) -> None:
        """Write the table anew as one part, which is faster to read."""
        manifest = self.manifest()
        part = self._write(self.read(), manifest["version"] + 1)
        self._publish(manifest | {"version": manifest["version"] + 1, "folders": {b: [part] for b in manifest["folders"]}})

    def merge(self, batch: DataFrame, label: str, rule: Callable[[DataFrame, DataFrame], DataFrame],
              touched: list[Row] | None = None) -> dict:
        """Merge a batch by ``rule(stored rows, batch rows)``, which gets the
        stored rows of the batch's keys and returns the new state of these keys.

        Returns what it logs: ``label``, ``rows`` of the batch, and the
        ``inserted``, ``updated`` and ``total`` keys.  A label that was merged
        before changes nothing.  ``touched`` is what the method of that name
        returns for the batch, if the caller has it already.
        """
        manifest = self.manifest()
        done = [entry for entry in manifest["log"] if entry["label"] == label]
        if done:
            return done[0]
        if len({part for parts in manifest["folders"].values() for part in parts}) >= MOST_PARTS:
            self.compact()
            manifest = self.manifest()
        touched = self.touched(batch).collect() if touched is None else touched
        keys, inserted = (sum(r[c] for r in touched) for c in ("keys", "inserted"))
        stored = self.spark.createDataFrame([], self.schema)
        if keys > inserted:
            wanted = batch.select(*self.keys)
            versions = self._versions({r["bucket"] for r in touched})
            stored = self._newest(versions.join(F.broadcast(wanted) if keys <= LOOKUP_KEYS else wanted, self.keys, "left_semi"))
        part = self._write(rule(stored, batch), manifest["version"] + 1)
        total = manifest["log"][-1]["total"] if manifest["log"] else 0
        entry = {"label": label, "rows": sum(r["rows"] for r in touched), "inserted": inserted,
                 "updated": keys - inserted, "total": total + inserted}
        folders = {str(r["bucket"]): [*manifest["folders"].get(str(r["bucket"]), []), part] for r in touched}
        self._publish({"version": manifest["version"] + 1, "log": [*manifest["log"], entry],
                       "folders": manifest["folders"] | folders})
        return entry
