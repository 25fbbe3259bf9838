"""Web archives (WARC 1.1): a Spark data source that reads them and a writer.

The reader plans one task per group of files, parses a record's headers first
and decides by them alone whether the record is wanted.  Unwanted payloads are
never decoded, and where the archive states the length of a compressed record,
as the writer here does, they are not even decompressed.
"""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith)
from pyspark.sql.types import StructType

from tillbook.llm.storage import file_system, files_in, whole_file
from tillbook.session import run_folder
from tillbook.sources.tables import read_table

HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long"
TASK_BYTES = 128 << 20
_LENGTH = struct.Struct("<4BIBBHBBHQ")  # gzip header with one extra field, the member's length
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, one row per record.

    Options: ``payload`` (``true`` adds the binary column ``payload``, null
    for records without one), ``suffix`` (files to read, default ``.warc.gz``).
    Filters on header columns by ``=``, ``IN`` and prefix are applied before a
    payload is touched.  Records without a length header end their file.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA + (", payload binary" if self._payload() else "")

    def _payload(self) -> bool:
        return self.options.get("payload", "false").lower() == "true"

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("suffix", ".warc.gz"), self._payload())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, suffix: str, payload: bool):
        self.path, self.suffix, self.payload = path, suffix, payload
        self.wanted: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        groups, held = [[]], 0
        for path, size in files_in(self.path, self.suffix):
            if groups[-1] and held + size > TASK_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(path)
            held += size
        return [_Files(g) for g in groups]

    def _keeps(self, row: dict) -> bool:
        for f in self.wanted:
            value = row[f.attribute[0]]
            if value is None or not (value == f.value if isinstance(f, EqualTo) else
                                     value in f.value if isinstance(f, In) else value.startswith(f.value)):
                return False
        return True

    def read(self, partition: _Files) -> Iterator[tuple]:
        for path in partition.paths:
            store, at = file_system(path)
            with store.open_input_file(at) as file:
                for record in (_members if path.endswith(".gz") else _records)(file):
                    row = {k: record.headers.get(v.lower()) for k, v in HEADERS.items()}
                    if row["payload_digest"]:
                        row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
                    if not self._keeps(row):
                        continue
                    http, body = record.http(self.payload and row["record_type"] != "revisit")
                    size = http.get("content-length")
                    if size is None and body is not None:
                        size = len(body)
                    out = (*row.values(), int(size) if size is not None else None)
                    yield (*out, body) if self.payload else out


def _parsed(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if v}


class _Record:
    """A record of which only the headers are read until its block is asked for."""

    def __init__(self, more, start: bytes = b""):
        self._more, self._data = more, start
        self.headers = _parsed(self._until(0))
        self._block = self._data.find(b"\r\n\r\n") + 4
        self.length = int(self.headers.get("content-length", 0))

    def _until(self, at: int) -> bytes:
        while (end := self._data.find(b"\r\n\r\n", at)) < 0:
            if not (data := self._more()):
                return self._data[at:]
            self._data += data
        return self._data[at:end]

    def http(self, whole: bool) -> tuple[dict[str, str], bytes | None]:
        """HTTP headers of the block and, if asked for, what follows them."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self._read(self._block) if whole else None
        head = self._until(self._block)
        return _parsed(head), self._read(self._block + len(head) + 4) if whole else None

    def _read(self, start: int) -> bytes:
        parts, held = [self._data], len(self._data)
        while held < self._block + self.length and (data := self._more()):
            parts.append(data)
            held += len(data)
        self._data = b"".join(parts)
        return self._data[start:self._block + self.length]


def _members(file: pa.NativeFile) -> Iterator[_Record]:
    """Records of an archive that compresses each one by itself."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        head = file.read(_LENGTH.size)
        known = len(head) == _LENGTH.size and head[3] == 4 and head[12:14] == b"SL"
        unpack = zlib.decompressobj(31)
        held = [head]

        def more() -> bytes:
            while not unpack.eof:
                data = unpack.unconsumed_tail or held.pop() if held else unpack.unconsumed_tail or file.read(1 << 14)
                if not data:
                    return b""
                if out := unpack.decompress(data, 1 << 16):
                    return out
            return b""

        yield _Record(more)
        if known:
            at += _LENGTH.unpack(head)[-1]
            continue
        while not unpack.eof and more():
            pass
        at = file.tell() - len(unpack.unused_data)


def _records(file: pa.NativeFile) -> Iterator[_Record]:
    """Records of an uncompressed archive."""
    at, end = 0, file.size()
    while at < end:
        file.seek(at)
        record = _Record(lambda: file.read(1 << 14))
        yield record
        if "content-length" not in record.headers:
            return
        at += record._block + record.length + 4


def _record(page_id: int, url: str | None, payload: bytes, digest: str, response_id: int, date: str) -> bytes:
    revisit = response_id != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{response_id}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    pack = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = pack.compress(record) + pack.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _LENGTH.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, ord("S"), ord("L"), 8, _LENGTH.size + len(body)) + body


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``(page_id, url, html)``, one compressed
    archive per partition, and return ``(path, records)``.

    Of the pages with an equal payload of at least ``least_bytes`` bytes, the
    one with the largest id becomes a response and the others revisit it.
    Null pages have an empty payload, null addresses no address.  Repeated rows
    are written one by one.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    named = rows.join(newest, "digest").withColumn(
        "newest", F.when(F.length("payload") >= least_bytes, F.col("newest")).otherwise(F.col("page_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records = f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        with whole_file(path) as out:
            for batch in batches:
                for page_id, url, payload, digest, response in zip(*(
                        batch.column(c) for c in ("page_id", "url", "payload", "digest", "newest"))):
                    digest = base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    out.write(_member(_record(page_id.as_py(), url.as_py(), payload.as_py(), digest,
                                              response.as_py(), date)))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return named.mapInArrow(write, "path string, records long")


def read_archives(spark: SparkSession, folder: str, payload: bool = False) -> DataFrame:
    """The records of all archives below a folder."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    target = run_folder(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), target).agg(F.sum("records")).collect()

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(spark, target).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "target_uri")
