"""Scratch directories and staged output on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

LOCAL_SCRATCH_VARIABLE = "STAGEBOOK_LOCAL_SCRATCH"


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the last glob match, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.qualified())
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified()} to {target.qualified()}")


class _ScratchFolder(Location):
    """A unique directory under the shared scratch root, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{_get_scratch_root(spark)}/stagebook-{unique_name()}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_enclosing_scratch: ContextVar[_ScratchFolder | None] = ContextVar(
    "enclosing_scratch", default=None
)


def unique_name() -> str:
    return uuid.uuid4().hex


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which lasts until the application ends.

    Only a local session may leave that setting out; it then uses the folder in the environment
    variable ``STAGEBOOK_LOCAL_SCRATCH``, or else its warehouse folder.
    """
    parent_dir = _enclosing_scratch.get()
    return (
        f"{parent_dir.qualified()}/{unique_name()}"
        if parent_dir
        else _ScratchFolder(spark).qualified()
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch directories on exit, so they don't accumulate in long-running jobs."""
    scratch_dir = _ScratchFolder(spark)
    token = _enclosing_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _enclosing_scratch.reset(token)
        scratch_dir.discard()


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with zstd compression, which produces smaller Parquet files than Spark's default."""
    return rows.write.option("compression", "zstd")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back using ``spark`` or its own session.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    accurate size statistics and column pruning.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    compact_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path, then move it to ``folder`` once the write succeeds.

    A failed write leaves the existing version in place. A replaced version is archived in the
    sibling directory ``_earlier``.
    """
    parent, name = posixpath.split(folder.rstrip("/"))
    version_name = f"{name}-{unique_name()}"
    staging_path = posixpath.join(parent, "_drafts", version_name)
    yield staging_path
    target = Location(spark, folder)
    if target.exists():
        target.move_to(
            Location(spark, posixpath.join(parent, "_earlier", version_name))
        )
    Location(spark, staging_path).move_to(target)
