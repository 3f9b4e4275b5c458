"""Streaming I/O for tasks that read and write custom file formats on shared storage."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stagebook.sources.folders import Location

# Maps Hadoop URI schemes to Arrow schemes for the filesystems that Arrow can stream from.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def resolve_new_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified URI of an output directory. It must not exist, as output is never overwritten."""
    location = Location(spark, output_dir)
    if location.exists():
        raise FileExistsError(location.qualified())
    return location.qualified()


def can_stream(address: str) -> bool:
    return address.partition(":")[0] in _ARROW_SCHEMES


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*)?(/.*)", address, re.DOTALL
    ).groups()
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(path)}"
    )


def open_input(address: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompression."""
    fs, path = _resolve_filesystem(address)
    return fs.open_input_stream(path, compression=None)


@contextmanager
def writing(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to the target path on success.

    A lost executor leaves no partial file visible to readers, and a retried task replaces its own output.
    """
    fs, path = _resolve_filesystem(address)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
