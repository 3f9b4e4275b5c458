"""Recommended Spark session configuration, and helpers for task sizing and concurrent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write accepted and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs, loops and streams run many short, similar queries. Cache their generated code, avoid per-session
    # class loaders, and skip per-expression debug info and verbose descriptions of every plan update.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Streaming state grows with the number of sales and companies, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For single-machine sessions with short tasks. By default each task zeroes memory pages of up to 64 MB, and
# the garbage collector competes with tasks for cores. This page size limits a task to 16 GB.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

CONCURRENT_ACTIONS = 8

# Rows of ids, dates and prices expand to over ten times their compressed size when a task sorts or groups them.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` extend or override them."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("stagebook")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int, fan_out: int = 1) -> Iterator[None]:
    """Cap partition sizes within a ``with`` block, so that more input produces more tasks instead of larger ones.

    ``rows`` is the row count of the largest shuffled table, and ``fan_out`` the approximate number of join
    output rows per input row. Existing settings that produce smaller tasks are preserved.
    """
    target_bytes = max(TASK_BYTES // fan_out, 1 << 20)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    limits = {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * target_bytes,
    }
    settings = {
        key: str(min(limit, _parse_byte_size(spark.conf.get(key))))
        for key, limit in limits.items()
    }
    num_partitions = rows * fan_out // TASK_ROWS
    if num_partitions > int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings[initial_partitions_key] = settings["spark.sql.shuffle.partitions"] = (
            str(num_partitions)
        )
    with temporary_settings(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64m`` or ``64MB``, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, and return the results in input order.

    This lets independent writes use the executors that the last tasks of a single write leave idle.
    Each action inherits the caller's job group, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
