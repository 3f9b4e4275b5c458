"""Skew-tolerant ranks, running sums and top-k that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagebook.sources.folders import materialize

GROUP_LIMIT_SETTING = "spark.stagebook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

Order = Sequence[Column | str]


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the groups that exceed the group limit."""
    return (
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > get_group_limit(df))
        .select(*keys)
    )


def has_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the group limit. Triggers one job that reads only the keys."""
    return not find_large_groups(df, keys).isEmpty()


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *,
    split: bool,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sum and lag columns within each ordered group.

    ``sums`` defines running sums of non-null values, up to and including the current row. ``previous``
    defines lag columns, which are null for a group's first row.

    Set ``split`` if a group may be large. To check, call ``has_large_group`` on this DataFrame or on a
    cheaper one with groups at least as large. Without ``split``, a plain window is used. With it, the rows
    are divided into even, consecutive slices that are scanned independently, and each slice is combined
    with the carry-over from the preceding ones. The result is the same either way.
    """
    sums, previous = sums or {}, previous or {}
    if not split:
        return df.withColumns(_build_window_columns(keys, order_by, sums, previous))
    chunk_cols = _build_window_columns(["_piece"], ["_row"], sums, previous)
    is_first_in_chunk = F.col("_row") == F.col("_first_row")
    return _scan_range_partitions(df, keys, order_by, sums, previous).select(
        *df.columns,
        *((F.col("_carried")[name] + chunk_cols[name]).alias(name) for name in sums),
        *(
            F.when(is_first_in_chunk, F.col("_carried")[name])
            .otherwise(chunk_cols[name])
            .alias(name)
            for name in previous
        ),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str, *, split: bool
) -> DataFrame:
    """Add a 1-based row number within each group. See ``with_running_columns`` for ``split``."""
    running_count = {output_col: F.lit(1)}
    if not split:
        return with_running_columns(df, keys, order_by, split=False, sums=running_count)
    row_number = F.col("_carried")[output_col] + F.col("_row") - F.col("_first_row") + 1
    return _scan_range_partitions(df, keys, order_by, running_count, {}).select(
        *df.columns, row_number.alias(output_col)
    )


def with_chunked_row_number(
    df: DataFrame,
    keys: Sequence[str],
    chunk_by: Sequence[Column],
    order_by: Order,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``chunk_by`` then ``order_by``, in one lazy plan.

    Keys must be non-null and ``chunk_by`` must be numeric. Each chunk is numbered independently and offset by
    the sizes of the preceding chunks, so only a large group's chunk sizes are shuffled to a single task.
    """
    chunk_cols = {
        f"_piece_{i}": F.coalesce(expr, F.lit(0)) for i, expr in enumerate(chunk_by)
    }
    chunk_keys = [*keys, *chunk_cols]
    numbered = df.withColumns(chunk_cols).withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*chunk_keys).orderBy(*order_by)),
    )
    # Derive the sizes from the numbered rows so both sides of the join reuse the same shuffle.
    chunk_sizes = numbered.groupBy(*chunk_keys).agg(F.max(output_col).alias("_size"))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*chunk_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = chunk_sizes.select(
        *chunk_keys,
        (F.sum("_size").over(running_window) - F.col("_size")).alias("_offset"),
    )
    return numbered.join(offsets.hint("merge"), chunk_keys).select(
        *df.columns, (F.col("_offset") + F.col(output_col)).alias(output_col)
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: F.sum(expr).over(running_window) for name, expr in sums.items()} | {
        name: F.lag(expr).over(window) for name, expr in previous.items()
    }


def _scan_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Sort the rows into slices of at most ``get_group_limit`` rows and attach each chunk's carry-over.

    ``_piece`` identifies a chunk: one group's rows within a slice. ``_row`` increments from the chunk's
    ``_first_row``. ``_carried`` holds the sums over the group's preceding chunks and their last row's values.
    """
    # Range bounds come from sampling, so materialize the sorted rows before reading them twice.
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sliced = sorted_df.withColumn(
        "_slice", F.col("_row") - F.col("_row") % get_group_limit(df)
    )
    chunk_stats = sliced.groupBy(*keys, "_slice").agg(
        F.min("_row").alias("_first_row"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
        *(F.max_by(expr, "_row").alias(name) for name, expr in previous.items()),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sums
        ),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    )
    chunk_key = F.struct("_slice", *keys).alias("_piece")
    return sliced.select("*", chunk_key).join(
        chunk_stats.select(chunk_key, "_first_row", carry_over.alias("_carried")),
        "_piece",
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark pushes a small row number limit below the shuffle, so each task shuffles at most
    ``k`` rows per group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with their row number in a leading ``place`` column."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
