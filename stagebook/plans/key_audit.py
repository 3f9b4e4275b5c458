"""Primary key audit for the stored tables, since Parquet doesn't enforce key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.functions.amounts import coalesce_zero
from stagebook.functions.conditions import any_null
from stagebook.operators.joins import union_all
from stagebook.rules.bookings import with_real_dates
from stagebook.rules.sales import to_payment_rows, tickets_of
from stagebook.session import run_concurrently
from stagebook.sources.folders import materialize, publishing
from stagebook.sources.schemas import (
    DONATION,
    PAYMENT_DATE,
    REPRESENTATION,
    STORED_TABLES,
    TICKET_SHOW,
    TICKETS,
    Table,
)
from stagebook.sources.tables import Tables

STORED, APPENDED = "stored", "appended"


def audit_primary_keys(
    spark: SparkSession, tables: Tables, output_dir: str, with_feeds: bool = True
) -> DataFrame:
    """Count each table's rows, null keys, distinct keys, duplicate keys and keys with conflicting rows.

    The ``stored`` stage audits the tables as they are, and ``appended`` as if every feed row were appended without
    validation. Rows with a null or duplicate key are published to ``<output_dir>/<table>/stage=<stage>``.
    Only keys are shuffled to find these rows, and every metric except the row count is derived from them.
    """
    feed_rows = _map_feeds_to_tables(tables) if with_feeds else {}
    stages = [STORED, APPENDED] if with_feeds else [STORED]

    def audit_table(table: Table) -> tuple[DataFrame, DataFrame]:
        df = tables[table].select(*table.columns, F.lit(True).alias("is_stored"))
        if table in feed_rows:
            df = df.union(feed_rows[table].select(*table.columns, F.lit(False)))
        violations = _find_key_violations(df, table).where(F.col("stage").isin(stages))
        with publishing(spark, f"{output_dir}/{table.name}") as staging_path:
            violations.write.partitionBy("stage").parquet(staging_path)
        table_name = F.lit(table.name).alias("table_name")
        key_json = F.when(~any_null(table.key), F.to_json(F.struct(*table.key))).alias(
            "key"
        )
        written = spark.read.schema(violations.schema).parquet(
            f"{output_dir}/{table.name}"
        )
        serialized = written.select(
            "stage",
            table_name,
            key_json,
            F.to_json(F.struct(*table.columns)).alias("row"),
        )
        return (
            df.agg(*_count_rows_per_stage())
            .unpivot([], stages, "stage", "n_rows")
            .select("*", table_name),
            serialized,
        )

    row_counts, violations = map(
        union_all, zip(*run_concurrently(spark, audit_table, reversed(STORED_TABLES)))
    )
    has_key = F.isnotnull("key")
    group_cols = ["stage", "table_name"]
    violation_counts = (
        violations.groupBy(*group_cols, "key")
        .agg(F.count("*").alias("rows"), F.count_distinct("row").alias("versions"))
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(~has_key, F.col("rows"))).alias("null_key_rows"),
            F.sum(F.col("rows") - has_key.cast("int")).alias("surplus_rows"),
            F.count_if(has_key).alias("repeated_keys"),
            F.count_if(has_key & (F.col("versions") > 1)).alias("conflicting_keys"),
        )
    )
    metrics = row_counts.join(violation_counts, group_cols, "left")
    return metrics.select(
        *group_cols,
        "n_rows",
        coalesce_zero("null_key_rows").alias("null_key_rows"),
        (F.col("n_rows") - coalesce_zero("surplus_rows")).alias("n_keys"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("repeated_keys", "conflicting_keys")
        ),
    )


def _map_feeds_to_tables(tables: Tables) -> dict[Table, DataFrame]:
    sales = tables.ticket_feed
    return {
        DONATION: tables.donation_feed,
        REPRESENTATION: with_real_dates(tables.booking_feed),
        TICKETS: tickets_of(sales),
        PAYMENT_DATE: to_payment_rows(sales),
        TICKET_SHOW: sales,
    }


def _count_rows_per_stage() -> list[Column]:
    return [F.count_if("is_stored").alias(STORED), F.count("*").alias(APPENDED)]


def _find_key_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows with a null or duplicate key, once for each ``stage`` in which the violation occurs."""
    has_null_key = any_null(table.key)
    key_counts = (
        df.where(~has_null_key).groupBy(*table.key).agg(*_count_rows_per_stage())
    )
    joined = df.join(
        materialize(key_counts.where(F.col(APPENDED) > 1)), list(table.key), "left"
    )
    is_stored_violation = F.col("is_stored") & (has_null_key | (F.col(STORED) > 1))
    stages = F.when(is_stored_violation, F.lit([STORED, APPENDED])).otherwise(
        F.lit([APPENDED])
    )
    return joined.where(has_null_key | F.isnotnull(APPENDED)).select(
        *table.columns, F.explode(stages).alias("stage")
    )
