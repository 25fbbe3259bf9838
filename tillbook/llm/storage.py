"""Files that tasks write to and read from shared storage.

Paths may be plain paths or URIs of any file system that Arrow supports
(``file``, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """A file to write that appears under its name only when complete.  A
    task that runs twice replaces it by an equal one."""
    store, at = file_system(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    part = f"{at}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, at)


def files_in(path: str, suffix: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of each file below a folder, in order of names; a
    path of a file gives that file."""
    store, at = file_system(path)
    scheme = path[:len(path) - len(at)] if path.endswith(at) else ""
    info = store.get_file_info(at)
    found = [info] if info.type == fs.FileType.File else store.get_file_info(
        fs.FileSelector(at, recursive=True, allow_not_found=True))
    return sorted((scheme + f.path, f.size) for f in found
                  if f.type == fs.FileType.File and f.path.endswith(suffix))
