"""Direct file I/O from tasks, on any file system Arrow supports: local mounts, HDFS, S3 or GCS."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """Return the local path for a Hadoop-style ``file:`` URI, or None for any other file system."""
    path = uri.removeprefix("file:")
    return "/" + path.lstrip("/") if path.startswith("/") else None


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    with open_file(uri) as file:
        return file.read()


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never publish partial output."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def write_bytes(uri: str, content: bytes) -> None:
    with new_file(uri) as file:
        file.write(content)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
