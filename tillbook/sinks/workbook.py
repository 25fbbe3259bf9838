"""Spreadsheet workbooks (.xlsx) written and read on executors.

There is no workbook data source in Spark, so each partition is encoded
or decoded by a small Arrow-batched task: writing produces one workbook
per partition (first sheet ``Sheet1``, a header row, then the rows) and
returns a manifest row per file; reading decodes the first sheet of each
file of a ``binaryFile`` scan.  Files go through ``pyarrow.fs``, so any
shared file system Arrow supports works; a workbook is written under a
temporary name and renamed when complete, so a retried task never
leaves a half-written file behind.

Long ids are written as text cells so that spreadsheet programs do not
round them to 15 significant digits.  A sheet holds at most 1,048,576
rows; a partition larger than that is split over several workbooks.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import io
import re
import uuid
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_SHEET_ROWS = 1_048_576
# Day 0 of spreadsheet date serials (dates are days since then, times the
# fraction of a day).
SERIAL_EPOCH = "1899-12-30 00:00:00"
_SERIAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '</Relationships>')

# Characters that XML cannot hold or changes are written as ``_xHHHH_``, and
# so is the first character of a text that looks like such an escape.
_TO_ESCAPE = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _column_letter(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)) and not (
            isinstance(value, int) and abs(value) >= 10 ** 15):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f").rstrip("0").rstrip(".")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    text = escape(_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def encode_workbook(columns: list[str], rows) -> bytes:
    """An .xlsx file: header row of ``columns`` then ``rows``."""
    out = io.StringIO()
    out.write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
              '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<sheetData>')
    letters = [_column_letter(i) for i in range(len(columns))]
    for r, values in enumerate([columns] + list(rows), start=1):
        out.write(f'<row r="{r}">')
        out.write("".join(_cell(f"{letters[i]}{r}", v) for i, v in enumerate(values)))
        out.write("</row>")
    out.write("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        zf.writestr("_rels/.rels", _ROOT_RELS)
        zf.writestr("xl/workbook.xml", _WORKBOOK)
        zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        zf.writestr("xl/worksheets/sheet1.xml", out.getvalue())
    return buf.getvalue()


def file_system(path: str):
    from pyarrow import fs
    if "://" not in path:
        path = "file://" + (path[len("file:"):] if path.startswith("file:") else path)
    return fs.FileSystem.from_uri(path)


def _put(path: str, data: bytes) -> None:
    filesystem, target = file_system(path)
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp) as stream:
        stream.write(data)
    filesystem.move(temp, target)


def write_workbooks(df: DataFrame, folder: str, name: str,
                    partition_rows: int = MAX_SHEET_ROWS - 1) -> DataFrame:
    """One workbook per partition of ``df`` (more if a partition exceeds a
    sheet); returns ``path, rows`` per written file.  Lazy: the files are
    written when the manifest is evaluated."""
    columns = df.columns
    folder = folder.rstrip("/")

    def encode(batches):
        import pyspark
        ctx = pyspark.TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        rows, chunk, paths, counts = [], 0, [], []

        def flush():
            nonlocal rows, chunk
            if not rows and chunk:
                return
            path = f"{folder}/{name}-{part:05d}-{chunk:03d}.xlsx"
            _put(path, encode_workbook(columns, rows))
            paths.append(path)
            counts.append(len(rows))
            rows, chunk = [], chunk + 1

        for batch in batches:
            for row in batch.to_pylist():
                rows.append([row[c] for c in columns])
                if len(rows) >= partition_rows:
                    flush()
        if rows or not paths:
            flush()
        yield pa.RecordBatch.from_pydict({"path": paths, "rows": counts},
                                         schema=pa.schema([("path", pa.string()),
                                                           ("rows", pa.int64())]))

    return df.mapInArrow(encode, "path string, rows bigint")


# ------------------------------------------------------------- reading

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"


def _ref_column(ref: str) -> int:
    index = 0
    for ch in ref:
        if ch.isalpha():
            index = index * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return index - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    import xml.etree.ElementTree as ET
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_NS}sheets/{_NS}sheet")
    rel_id = first.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def decode_workbook(data: bytes) -> list[list]:
    """Rows of the first sheet as lists of text/number values (None for
    empty cells); shared strings, inline strings and booleans resolved."""
    import xml.etree.ElementTree as ET
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
                shared.append(_unescaped("".join(t.text or "" for t in si.iter(f"{_NS}t"))))
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows = []
    for row in sheet.iter(f"{_NS}row"):
        values = {}
        for pos, c in enumerate(row.iter(f"{_NS}c")):
            ref = c.get("r")
            col = _ref_column(ref) if ref else pos
            kind = c.get("t")
            v = c.find(f"{_NS}v")
            if kind == "inlineStr":
                value = _unescaped("".join(t.text or "" for t in c.iter(f"{_NS}t")))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = v.text == "1"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = v.text
            values[col] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``path, record_no, cells`` per data row of the first sheet of every
    workbook under ``folder``; ``cells`` maps header name to cell text."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(folder).select("path", "content"))

    def decode(batches):
        for batch in batches:
            paths, numbers, cells = [], [], []
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                rows = decode_workbook(content)
                if not rows:
                    continue
                header = [("" if h is None else str(h)).strip() for h in rows[0]]
                for i, row in enumerate(rows[1:], start=1):
                    if all(v is None or v == "" for v in row):
                        continue
                    paths.append(path)
                    numbers.append(i)
                    cells.append([(h, None if j >= len(row) or row[j] is None
                                   else _text(row[j])) for j, h in enumerate(header)])
            yield pa.RecordBatch.from_pydict(
                {"path": paths, "record_no": numbers, "cells": cells},
                schema=pa.schema([("path", pa.string()), ("record_no", pa.int64()),
                                  ("cells", pa.map_(pa.string(), pa.string()))]))

    return files.mapInArrow(decode, "path string, record_no bigint, cells map<string,string>")


def _text(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def serial_to_timestamp(text):
    """A spreadsheet date serial (days since 1899-12-30, fraction = time
    of day) as ``timestamp_ntz``, to the microsecond."""
    value = text.cast("decimal(20,10)")
    days = F.floor(value).cast("int")
    seconds = F.round((value - F.floor(value)) * 86400, 6).cast("decimal(18,6)")
    return (F.lit(SERIAL_EPOCH).cast("timestamp_ntz")
            + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds))


def _typed_cell(text, dtype):
    kind = dtype.typeName()
    if kind == "string":
        return text
    if kind in ("timestamp_ntz", "timestamp", "date"):
        serial = serial_to_timestamp(text).cast(dtype)
        return F.when(text.rlike(_SERIAL_TEXT), serial).otherwise(text.try_cast(dtype))
    return text.try_cast(dtype)


def typed_columns(cells: DataFrame, schema) -> DataFrame:
    """Cast the header-named cells of :func:`read_workbooks` into
    ``schema`` by column name (case ignored); absent columns are NULL.
    Date and time columns accept text or spreadsheet date serials."""
    lowered = cells.select("path", "record_no",
                           F.transform_keys("cells", lambda k, v: F.lower(k)).alias("cells"))
    return lowered.select(*[
        _typed_cell(F.col("cells")[f.name.lower()], f.dataType).alias(f.name)
        for f in schema.fields], "path", "record_no")
