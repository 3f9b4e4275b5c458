"""Row-level checks for the declared constraints: required values, size limits, unique keys and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import all_matching_labels, any_null
from stagebook.operators.joins import with_match_flag
from stagebook.sources.schemas import (
    FOREIGN_KEYS,
    MAX_MAGNITUDE,
    MAX_TEXT_LENGTH,
    REQUIRED_COLUMNS,
    UNIQUE_LABELS,
    ForeignKey,
    Table,
)
from stagebook.sources.tables import Tables


def build_limit_checks(table: Table) -> dict[str, Column]:
    """Map each column with a size limit to a predicate that is true when it is exceeded. Date strings are exempt."""
    checks = {}
    for column, data_type in table.columns.items():
        if column in MAX_MAGNITUDE:
            checks[column] = ~F.col(column).between(
                -MAX_MAGNITUDE[column], MAX_MAGNITUDE[column]
            )
        elif data_type == "string" and column != "dat":
            checks[column] = F.length(column) > MAX_TEXT_LENGTH
    return checks


def count_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key value as n_rows, skipping keys with nulls, which are exempt from key constraints."""
    return df.where(~any_null(key)).groupBy(*key).agg(F.count("*").alias("n_rows"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that appear in more than one row, with their counts in n_rows."""
    return count_keys(df, key).where(F.col("n_rows") > 1)


def get_parent_keys(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return the parent table's key values, renamed to the child's foreign-key columns."""
    return (
        tables[foreign_key.parent]
        .select(*foreign_key.parent.key)
        .toDF(*foreign_key.columns)
    )


def with_violations(
    table: Table,
    df: DataFrame,
    parent_tables: Tables,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``violations``: a comma-separated list of the constraints each row violates, or an empty string.

    Without ``existing_df``, ``df`` is a full table whose primary key is known to be unique. With it,
    ``df`` holds rows to append to ``existing_df``, and the primary key is checked too. Rows are
    unordered, so every row that shares a duplicate key is flagged.
    """
    checks = {
        f"required:{column}": F.isnull(column) for column in REQUIRED_COLUMNS[table]
    }
    checks |= {
        f"size:{column}": exceeds_limit
        for column, exceeds_limit in build_limit_checks(table).items()
    }
    flagged = df

    unique_keys = {} if existing_df is None else {"key": table.key}
    if label := UNIQUE_LABELS.get(table):
        unique_keys[label] = (label,)
    for name, key in unique_keys.items():
        key_values = (
            df.select(*key)
            if existing_df is None
            else df.select(*key).unionByName(existing_df.select(*key))
        )
        flagged = with_match_flag(
            flagged,
            find_duplicate_keys(key_values, key).select(*key),
            f"_repeats_{name}",
        )
        checks[f"unique:{name}"] = F.col(f"_repeats_{name}")

    for foreign_key in FOREIGN_KEYS:
        if foreign_key.child is table:
            parent_name = foreign_key.parent.name
            flagged = with_match_flag(
                flagged,
                get_parent_keys(parent_tables, foreign_key),
                f"_in_{parent_name}",
            )
            checks[f"parent:{parent_name}"] = ~any_null(foreign_key.columns) & ~F.col(
                f"_in_{parent_name}"
            )

    return flagged.select(
        *table.columns, all_matching_labels(checks).alias("violations")
    )
