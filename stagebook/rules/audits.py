"""Data-quality audits over all tables. Parquet does not enforce constraints, so these detect violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import all_matching_labels, any_null, any_of
from stagebook.functions.text import format_key
from stagebook.operators.joins import union_all
from stagebook.rules.constraints import (
    build_limit_checks,
    count_keys,
    get_parent_keys,
    find_duplicate_keys,
)
from stagebook.sources import schemas
from stagebook.sources.schemas import Table
from stagebook.sources.tables import Tables

# Keys that should be unique, by check name. Besides the declared keys, this includes the narrower
# join keys used by reports, where duplicates cause fan-out and inflate counts.
UNIQUENESS_CHECKS = {
    "hall_id": (schemas.THEATER_HALL, ("id_theater",)),
    "hall_label": (schemas.THEATER_HALL, ("label_theater",)),
    "company_label": (schemas.THEATER_COMPANY, ("label_theater",)),
    "donor_label": (schemas.DONATORS, ("label_donator",)),
    "ticket": (schemas.TICKETS, ("id_ticket", "id_show", "id_theater")),
    "performance": (
        schemas.REPRESENTATION,
        ("dat", *schemas.SHOW_KEY, "id_theater_hall"),
    ),
    "new_ticket": (schemas.TICKET_FEED, schemas.TICKET_KEY),
    "new_performance": (schemas.BOOKING_FEED, schemas.PERFORMANCE_KEY),
}

# The feeds that these audits cover. New donations are validated on insert.
AUDITED_FEEDS = (schemas.BOOKING_FEED, schemas.TICKET_FEED)


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return the duplicate key values and their row counts for each check in ``UNIQUENESS_CHECKS``."""
    return union_all(
        find_duplicate_keys(
            _select_deduplicated(tables[table], table, key), key
        ).select(
            F.lit(name).alias("check_name"),
            format_key(key).alias("key_value"),
            "n_rows",
        )
        for name, (table, key) in UNIQUENESS_CHECKS.items()
    )


def null_violations(tables: Tables) -> DataFrame:
    """Return each feed row with nulls in required columns, along with the names of those columns."""

    def find_incomplete_rows(feed: Table) -> DataFrame:
        required_columns = schemas.REQUIRED_COLUMNS[feed]
        null_columns = all_matching_labels(
            {column: F.isnull(column) for column in required_columns}
        )
        incomplete_rows = tables[feed].where(any_null(required_columns))
        return incomplete_rows.select(
            F.lit(feed.name).alias("table_name"),
            "seq",
            null_columns.alias("null_columns"),
        )

    return union_all(map(find_incomplete_rows, AUDITED_FEEDS)).distinct()


def orphan_rows(tables: Tables) -> DataFrame:
    """Return each foreign-key value that has no parent row, with the number of rows referencing it."""
    return union_all(
        count_keys(tables[foreign_key.child], foreign_key.columns)
        .join(
            get_parent_keys(tables, foreign_key), list(foreign_key.columns), "left_anti"
        )
        .select(
            F.lit(foreign_key.child.name).alias("child_table"),
            F.lit(foreign_key.parent.name).alias("parent_table"),
            format_key(foreign_key.columns).alias("key_value"),
            "n_rows",
        )
        for foreign_key in schemas.FOREIGN_KEYS
    )


def domain_violations(tables: Tables) -> DataFrame:
    """Return each value that exceeds its column's declared size, with its row count."""
    violations = []
    for table in (*schemas.STORED_TABLES, *AUDITED_FEEDS):
        limit_checks = build_limit_checks(table)
        if not limit_checks:
            continue
        violation_structs = (
            F.struct(
                F.lit(column).alias("column_name"),
                F.when(exceeds_limit, format_key([column])).alias("bad_value"),
            )
            for column, exceeds_limit in limit_checks.items()
        )
        invalid_rows = _select_deduplicated(
            tables[table].where(any_of(limit_checks.values())),
            table,
            list(limit_checks),
        )
        violations.append(
            invalid_rows.select(
                F.lit(table.name).alias("table_name"),
                F.inline(F.array(*violation_structs)),
            )
        )
    return count_keys(union_all(violations), ["table_name", "column_name", "bad_value"])


def _select_deduplicated(
    df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns``; for a feed, also select seq and deduplicate redelivered rows."""
    return (
        df.select("seq", *columns).distinct()
        if table in schemas.FEEDS
        else df.select(*columns)
    )
