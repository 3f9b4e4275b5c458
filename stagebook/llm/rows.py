"""Helpers for materializing text-processing results and joining them back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.operators.joins import build_bloom_filter
from stagebook.session import temporary_settings
from stagebook.sources.folders import materialize, short_lived_scratch

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BITMAP_BITS_PER_KEY = 64
_MAX_BITMAP_BITS = 1 << 28


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch space and clean up its upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in the ``with`` block on exit. Yield a ``store`` for tables that must outlive it."""
    outer_context = copy_context()
    with short_lived_scratch(spark):
        yield partial(outer_context.run, store)


def prefilter_by_membership(
    rows: DataFrame, stored: DataFrame, column: str
) -> DataFrame:
    """Filter rows with a Bloom filter of ``stored[column]`` to reduce a join's shuffle. May keep false positives."""
    return rows.where(build_bloom_filter(stored.select(column), stored.count()))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a join key from the id and text hash, so rows with null or duplicate ids still match correctly."""
    return F.struct(
        F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("content"),
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    key: Column | None = None,
    sieve: Column | None = None,
) -> DataFrame:
    """Pack each input row into the struct ``row`` and left join the materialized ``findings`` on ``key``.

    Findings are usually sparse, so a bitmap of their ids (at most 32 MB) lets nearly all other rows bypass the
    join and avoid a shuffle. If there are too many findings for the bitmap to be selective, all rows are joined,
    or only those matching ``sieve``, a predicate on ``row`` that must never be null and must be true for every
    row with a finding. In either case, duplicate texts do not skew the join.
    """
    packed = docs.select(
        F.struct("*").alias("row"), (row_key() if key is None else key).alias("key")
    )
    n_findings = findings.count()
    n_bits = min(_BITMAP_BITS_PER_KEY * (n_findings + 1), _MAX_BITMAP_BITS)
    may_match = (
        _bitmap_contains(findings, F.xxhash64("key.id"), n_bits)
        if 2 * n_findings <= n_bits
        else sieve
    )
    if may_match is None:
        return packed.join(findings, "key", "left")
    return (
        packed.where(may_match)
        .join(findings, "key", "left")
        .unionByName(packed.where(~may_match), allowMissingColumns=True)
    )


def _bitmap_contains(rows: DataFrame, hash_col: Column, n_bits: int) -> Column:
    """Build a bitmap of ``hash_col`` over ``rows`` and return an approximate membership predicate."""
    position = F.pmod(hash_col, F.lit(n_bits)) + 1
    bucket = F.bitmap_bucket_number(position)
    bit = F.bitmap_bit_position(position)
    chunks = rows.groupBy(bucket.alias("bucket")).agg(
        F.bitmap_construct_agg(bit).alias("chunk")
    )
    bitmap = chunks.agg(
        F.map_from_entries(F.collect_list(F.struct("bucket", "chunk")))
    ).scalar()
    byte = F.conv(
        F.hex(F.substring(bitmap[bucket], (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    return F.bit_get(byte, (bit % 8).cast("int")).eqNullSafe(1)


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the struct ``row`` into columns. ``results`` replace columns of the same name or are appended."""
    row = F.col("row")
    names = packed.schema["row"].dataType.names
    columns = [results.get(name.lower(), row[name]).alias(name) for name in names]
    new_columns = [
        value.alias(name)
        for name, value in results.items()
        if name not in map(str.lower, names)
    ]
    return packed.select(*columns, *new_columns)


def deduplicate_by_group(packed: DataFrame, group: Column) -> DataFrame:
    """Deduplicate ``join_findings`` output, keeping the lowest id per group and all rows with a null group.

    Null ids sort last. Partial aggregation shuffles one row per group per task, so groups can be any size.
    """
    grouped = packed.select("row", "key", group.alias("group"))
    sort_key = F.struct(F.isnull("key.id"), "key")
    deduplicated = (
        grouped.where(F.isnotnull("group"))
        .groupBy("group")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return unpack_row(
        grouped.where(F.isnull("group")).select("row").union(deduplicated.select("row"))
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced inside a lambda."""
    return F.transform(F.array(value), func)[0]
