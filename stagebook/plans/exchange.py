"""Table exports to and imports from other systems, with control totals for reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.functions.amounts import coalesce_zero, total
from stagebook.operators.joins import union_all
from stagebook.session import run_concurrently, temporary_settings
from stagebook.sources.books import Books
from stagebook.sources.folders import publishing
from stagebook.sources.schemas import (
    PAYMENT_DATE,
    REPRESENTATION,
    STORED_TABLES,
    TICKET_SHOW,
    Table,
)
from stagebook.sources.tables import Tables
from stagebook.sources.text_files import (
    COMPRESSION,
    CORRUPT_RECORD_COLUMN,
    read_text_table,
    write_text_table,
)

# Maps each table exported by month to the amount column summed for its monthly control total.
MONTHLY_TABLES = {
    REPRESENTATION: "global_price",
    TICKET_SHOW: "price_ticket",
    PAYMENT_DATE: "price_ticket",
}

# Without concurrent writers, each task sorts and spills all its records just to separate valid from corrupt ones.
IMPORT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def export_text_files(
    spark: SparkSession,
    tables: Tables,
    output_dir: str,
    text_format: str,
    compression: str = COMPRESSION,
) -> None:
    """Write each stored table to ``<output_dir>/<table>`` as ``csv`` or ``json`` files."""

    def export_table(table: Table) -> None:
        write_text_table(
            tables[table], table, f"{output_dir}/{table.name}", text_format, compression
        )

    run_concurrently(spark, export_table, reversed(STORED_TABLES))


def get_corrupt_records_table(table: Table) -> Table:
    """Return the quarantine table for text records that don't match a table's schema."""
    return table.extended(
        f"unreadable_{table.name}", **{CORRUPT_RECORD_COLUMN: "string"}
    )


def import_text_files(books: Books, input_dir: str, text_format: str) -> None:
    """Rebuild the stored tables from the ``csv`` or ``json`` files in ``<input_dir>/<table>``.

    Records that don't match the schema are quarantined. Constraint checks are left to ``load_database``.
    """

    def import_table(table: Table) -> None:
        records = read_text_table(
            books.spark, table, f"{input_dir}/{table.name}", text_format
        )
        books.append_split(
            records,
            F.isnull(CORRUPT_RECORD_COLUMN),
            table,
            get_corrupt_records_table(table),
        )

    books.start_over()
    books.clear(*STORED_TABLES)
    with temporary_settings(books.spark, IMPORT_SETTINGS):
        run_concurrently(books.spark, import_table, reversed(STORED_TABLES))


def control_totals(tables: Tables) -> DataFrame:
    """Compute the row count, null count and an exact total per stored table and column, for reconciling copies.

    The total sums numeric values, days since the Unix epoch for dates, and lengths for strings.
    """

    def build_column_stats(column: str, dtype: str) -> Column:
        measure = {"string": F.length, "date": F.unix_date}.get(dtype, F.col)(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(column)).alias("n_nulls"),
            coalesce_zero(
                F.sum(measure.cast("decimal(19,0)") if dtype == "bigint" else measure)
            )
            .cast("decimal(38,2)")
            .alias("total"),
        )

    return union_all(
        tables[table]
        .agg(
            F.array(
                *(build_column_stats(*field) for field in table.columns.items())
            ).alias("columns")
        )
        .select(F.lit(table.name).alias("table_name"), F.inline("columns"))
        for table in STORED_TABLES
    )


def export_monthly_tables(
    spark: SparkSession, tables: Tables, output_dir: str
) -> DataFrame:
    """Publish the monthly tables to ``<output_dir>/<table>/month=<first day>`` and return the output's control totals."""

    def export_table(table: Table) -> DataFrame:
        df = tables[table].withColumn("month", F.trunc("dat", "month"))
        with publishing(spark, f"{output_dir}/{table.name}") as staging_path:
            # Rebalancing writes a small month as one file and splits a large one across many tasks.
            df.hint("rebalance", "month").write.partitionBy("month").parquet(
                staging_path
            )
        written = spark.read.schema(df.schema).parquet(f"{output_dir}/{table.name}")
        return written.select(
            F.lit(table.name).alias("table_name"),
            "month",
            "dat",
            F.col(MONTHLY_TABLES[table]).alias("amount"),
        )

    return (
        union_all(run_concurrently(spark, export_table, MONTHLY_TABLES))
        .groupBy("table_name", "month")
        .agg(
            F.count("*").alias("n_rows"),
            total("amount").alias("amount"),
            F.min("dat").alias("first_dat"),
            F.max("dat").alias("last_dat"),
        )
    )
