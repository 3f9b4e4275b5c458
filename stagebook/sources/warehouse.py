"""Spark catalog storage for the source tables, with the three largest bucketed by their join key.

Tickets, payments and seats make up nearly all of the data, and many queries join them on the
ticket key. Bucketing shuffles them once at write time, so those joins need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stagebook.session import run_concurrently
from stagebook.sources.schemas import (
    PAYMENT_DATE,
    SOURCE_TABLES,
    TICKET_KEY,
    TICKET_SHOW,
    TICKETS,
    Table,
)
from stagebook.sources.tables import Tables

# Read-only queries accept a database name with this prefix in place of a data directory.
CATALOG_PREFIX = "catalog:"

BUCKET_KEYS = {TICKETS: TICKETS.key, PAYMENT_DATE: TICKETS.key, TICKET_SHOW: TICKET_KEY}


def save_to_catalog(
    spark: SparkSession, tables: Tables, database: str, num_buckets: int
) -> None:
    """Save all tables to a database that doesn't already contain them. Each bucket should fit in one task."""

    def save_table(table: Table) -> None:
        df = tables[table].select(*table.columns)
        key = BUCKET_KEYS.get(table)
        writer = (
            df.repartition(num_buckets, *key)
            .write.bucketBy(num_buckets, *key)
            .sortBy(*key)
            if key
            else df.write
        )
        writer.saveAsTable(f"{database}.{table.name}", format="parquet")

    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    run_concurrently(spark, save_table, SOURCE_TABLES.values())


def load_catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Return a ``Tables`` instance backed by a catalog database."""
    return Tables(lambda table: spark.table(f"{database}.{table.name}"))
