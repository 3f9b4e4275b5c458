"""Joins that let Spark split skewed keys, and filters that prune the input of incremental joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.operators.ordering import get_group_limit

_BITS_PER_KEY = 16
_BITS_PER_CHUNK = 1 << 15
_MAX_BITMAP_BITS = 1 << 28


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated by the join key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. In a plain join, the
    final aggregation of ``agg_df`` runs inside the join stage, so one task processes the whole hot key.
    To avoid this, the partitioning of ``agg_df`` and of the result is hidden from the optimizer.
    The partitioning of ``df`` stays visible, so bucketed input is not shuffled.
    """
    key_aliases = {column: f"_lookup_{column}" for column in on}
    condition = [
        F.col(column) == _hide_partitioning(alias)
        for column, alias in key_aliases.items()
    ]
    joined = df.join(agg_df.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values()).withColumn(
        on[-1], _hide_partitioning(on[-1])
    )


def _hide_partitioning(column: str) -> Column:
    """Wrap a column in an identity expression that the optimizer doesn't trace back to it."""
    return F.greatest(column, column)


def keep_found(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df`` (left semi join). Either side may have duplicate keys."""
    return join_aggregate(df, other_df.select(*on).distinct(), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key doesn't exist in ``other_df``. Either side may have duplicate keys."""
    return join_aggregate(df, other_df.select(*on).distinct(), on, "left_anti")


def with_match_flag(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column marking rows that match ``keys`` on all its columns. ``keys`` must be distinct."""
    flagged = join_aggregate(
        df, keys.withColumn(name, F.lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(name, F.isnotnull(name))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), frames)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate for the min/max range of ``column`` in ``df``. Triggers one small Spark job.

    No row outside the range can match, so a small batch's range can filter the history it is joined
    with. The predicate is pushed down to the Parquet scan, which skips files based on their statistics.
    """
    return _build_range_filter_and_count(df, column)[0]


def _build_range_filter_and_count(df: DataFrame, column: str) -> tuple[Column, int]:
    # Collect the bounds as strings, because not every Spark date round-trips through Python.
    *bounds, count = df.agg(
        F.min(column).cast("string"), F.max(column).cast("string"), F.count(column)
    ).first()
    return (
        F.col(column).between(
            *(F.lit(bound).cast(df.schema[column].dataType) for bound in bounds)
        ),
        count,
    )


def semi_join_history(
    batch: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a large history table whose key exists in a materialized batch.

    The history is pruned by the range of the first key column, and a batch that is small enough to
    broadcast filters it without a shuffle. For a large batch, a Bloom filter drops nearly all non-matching
    rows before the shuffle, however wide the range. The cost of later joins then scales with the batch size.
    """
    in_range, count = _build_range_filter_and_count(batch, on[0])
    pruned_history = history.where(in_range)
    if get_group_limit(batch) < count < _MAX_BITMAP_BITS:
        keys = batch.select(
            *(
                F.col(column).try_cast(history.schema[column].dataType).alias(column)
                for column in on
            )
        )
        pruned_history = pruned_history.where(build_bloom_filter(keys, count))
    return keep_found(pruned_history, batch, on)


def build_bloom_filter(keys: DataFrame, count: int) -> Column:
    """Build a Bloom filter predicate (at most 32 MB) for ``count`` keys, with few false positives.

    The filtered DataFrame must have the columns of ``keys``, with the same types.
    """
    n_bits = min(_BITS_PER_KEY * (count + 1), _MAX_BITMAP_BITS)
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(n_bits))
    set_bits = keys.select(
        F.floor(bit_index / _BITS_PER_CHUNK).alias("id"),
        (bit_index % _BITS_PER_CHUNK).alias("bit"),
    )
    chunks = (
        set_bits.unionByName(
            keys.sparkSession.range(n_bits // _BITS_PER_CHUNK + 1),
            allowMissingColumns=True,
        )
        .repartition("id")
        .groupBy("id")
        .agg(F.bitmap_construct_agg("bit").alias("chunk"))
    )
    bitmap = chunks.agg(F.expr("listagg(chunk) WITHIN GROUP (ORDER BY id)")).scalar()
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit_index, 3).cast("int") + 1, 1)),
        16,
        10,
    ).cast("int")
    return F.bit_get(byte, (bit_index % 8).cast("int")).eqNullSafe(1)
