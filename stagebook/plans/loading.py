"""Load tables into the books and enforce their declared constraints."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.operators.joins import union_all
from stagebook.plans.known_dates import find_new_dates
from stagebook.rules.constraints import with_violations
from stagebook.session import bounded_tasks, run_concurrently
from stagebook.sources.books import Books
from stagebook.sources.schemas import DATES, FOREIGN_KEYS, STORED_TABLES, Table
from stagebook.sources.tables import Tables


def get_quarantine_table(table: Table) -> Table:
    """Return the table definition for a table's rejected rows and their constraint violations."""
    return table.extended(f"rejected_{table.name}", violations="string")


def load_database(source: Tables, books: Books) -> None:
    """Rebuild the books from the ten stored tables, keeping the rows that satisfy every constraint.

    Parent tables are loaded first, and a foreign key must reference a loaded row, so rejections cascade.
    Business rules aren't checked. The existing contents of the books are replaced atomically.
    """
    books.start_over()
    books.clear(*STORED_TABLES)
    max_row_count = max(
        run_concurrently(
            books.spark, lambda table: source[table].count(), STORED_TABLES
        )
    )
    with bounded_tasks(books.spark, max_row_count):
        for level in _iter_dependency_levels():
            run_concurrently(
                books.spark,
                lambda table: append_or_quarantine(
                    books, table, source[table], stored=None
                ),
                level,
            )
    books.append(DATES, find_new_dates(books, *map(books.read, STORED_TABLES)))


def load_counts(source: Tables, books: Books) -> DataFrame:
    """Return the source, loaded and quarantined row counts for each stored table."""
    readers = {
        "rows_read": source.__getitem__,
        "rows_loaded": books.read,
        "rows_rejected": lambda table: books.read(get_quarantine_table(table)),
    }
    tagged_rows = union_all(
        read(table).select(
            F.lit(table.name).alias("table_name"), F.lit(metric).alias("place")
        )
        for table in STORED_TABLES
        for metric, read in readers.items()
    )
    table_names = books.spark.range(1).select(
        F.explode(F.lit([table.name for table in STORED_TABLES])).alias("table_name")
    )
    return (
        tagged_rows.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(F.count_if(F.col("place") == metric).alias(metric) for metric in readers)
        )
    )


def append_or_quarantine(
    books: Books, table: Table, df: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Append and return the rows that satisfy the table's constraints, and quarantine the rest."""
    validated = with_violations(table, df, books.tables, stored)
    # Sort on write: the validation joins shuffle the dates and ids that incremental jobs filter on.
    return books.append_split(
        validated,
        F.col("violations") == "",
        table,
        get_quarantine_table(table),
        order=table.key[:1],
    )


def _iter_dependency_levels() -> Iterator[Sequence[Table]]:
    """Yield groups of stored tables in topological order, each depending only on earlier groups."""
    parents = {
        table: [key.parent for key in FOREIGN_KEYS if key.child is table]
        for table in STORED_TABLES
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while level := sorter.get_ready():
        yield level
        sorter.done(*level)
