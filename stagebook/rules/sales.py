"""Validation rules for ticket sales: a known customer, the correct fare and no duplicate tickets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import any_null, any_of
from stagebook.functions.fares import FARES, Fares, get_fare, is_wrong_fare
from stagebook.operators.joins import anti_join, with_match_flag, semi_join_history
from stagebook.operators.labels import (
    rename_producer_id,
    get_room_labels,
    get_show_labels,
)
from stagebook.rules.verdicts import (
    SALE_ERROR_CODES,
    VERDICT_COLUMNS,
    with_violated_rule,
    is_accepted,
    with_dedup_verdict,
)
from stagebook.session import run_concurrently
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    MAX_TEXT_LENGTH,
    REQUIRED_COLUMNS,
    ROOM_KEY,
    SHOW_KEY,
    TICKET_FEED,
    TICKET_KEY,
    TICKETS,
)
from stagebook.sources.tables import Tables


def unknown_customers(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Return tickets whose customer isn't in ``customers`` under any status."""
    unmatched_df = anti_join(
        tickets.select(*TICKETS.key, "id_customer"), customers, ["id_customer"]
    )
    return with_violated_rule("unknown_customer", unmatched_df)


def tariff_violations(tickets: DataFrame, fares: Fares = FARES) -> DataFrame:
    """Return tickets whose price doesn't match the fare for the claimed status, with the expected fare, if any."""
    status = F.col("status_customer")
    invalid_df = tickets.where(is_wrong_fare(status, F.col("price_ticket"), fares))
    return with_violated_rule(
        "wrong_fare",
        invalid_df.select(
            *TICKETS.key, status, get_fare(status, fares).alias("expected_price")
        ),
    )


def judge_sales(
    tables: Tables,
    sales: DataFrame,
    fares: Fares = FARES,
    *,
    turn: Column | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Deduplicate and validate sales, adding the ``with_verdict`` columns and, for accepted sales, paid_on.

    The verdict is the first of these that applies: ``missing_value``, ``too_long``,
    ``unknown_customer``, ``wrong_fare``, ``unknown_status`` (not one of the customer's statuses),
    ``unknown_show``, ``unknown_hall`` (no such hall with that capacity), ``duplicate_ticket`` (already stored, or
    accepted with a lower seq or ``turn``), ``accepted``. The label, the status and the ``optional``
    columns are nullable. A sale requires neither a scheduled performance nor an available seat.
    """
    price = F.col("price_ticket")
    rules = {
        "missing_value": any_null(
            column for column in REQUIRED_COLUMNS[TICKET_FEED] if column not in optional
        ),
        "too_long": any_of(
            F.length(column) > MAX_TEXT_LENGTH
            for column in ("label_ticket", "status_customer")
        ),
        "unknown_customer": F.col("customer_missing"),
        "wrong_fare": price.isNotNull()
        & is_wrong_fare(F.col("status_customer"), price, fares),
        "unknown_status": F.col("status_missing"),
        "unknown_show": F.col("show_missing"),
        "unknown_hall": F.col("room_missing"),
        "duplicate_ticket": F.col("ticket_stored"),
    }
    validated_df = with_dedup_verdict(
        _precheck_sales(tables, sales),
        rules,
        "duplicate_ticket",
        TICKET_KEY,
        turn,
        SALE_ERROR_CODES,
    )
    paid_on = F.when(is_accepted(), F.to_date("sold_at"))
    return validated_df.select(
        *TICKET_FEED.columns, *VERDICT_COLUMNS, paid_on.alias("paid_on")
    )


def _precheck_sales(tables: Tables, sales: DataFrame) -> DataFrame:
    """Deduplicate sales and flag unmatched foreign keys and already stored tickets. Null keys aren't flagged missing.

    Only the keys are joined to the tables. Invalid keys are usually few, so joining them back needn't shuffle the sales.
    """

    def find_missing_keys(reference_df: DataFrame, *key_cols: str) -> DataFrame:
        sale_keys_df = sales.select(*key_cols).where(~any_null(key_cols)).distinct()
        return sale_keys_df.join(
            reference_df.join(sale_keys_df, list(key_cols), "left_semi"),
            list(key_cols),
            "left_anti",
        )

    customers = tables.theater_customer.withColumnRenamed("status", "status_customer")
    invalid_keys = {
        "customer_missing": find_missing_keys(customers, "id_customer"),
        "status_missing": find_missing_keys(
            customers, "id_customer", "status_customer"
        ),
        "show_missing": find_missing_keys(get_show_labels(tables), *SHOW_KEY),
        "room_missing": find_missing_keys(get_room_labels(tables), *ROOM_KEY),
        "ticket_stored": semi_join_history(
            sales, rename_producer_id(tables.tickets), TICKET_KEY
        ).select(*TICKET_KEY),
    }
    flagged_df = sales.dropDuplicates(["seq"])
    for flag_name, keys_df in zip(
        invalid_keys,
        run_concurrently(sales.sparkSession, materialize, invalid_keys.values()),
    ):
        flagged_df = with_match_flag(flagged_df, keys_df, flag_name)
    return flagged_df


def tickets_of(sales: DataFrame, *keep: str) -> DataFrame:
    """Convert sales to rows of the tickets table, retaining the extra columns in ``keep``."""
    return sales.withColumnRenamed("id_theater_company", "id_theater").select(
        *TICKETS.columns, *keep
    )


def to_payment_rows(sales: DataFrame, *keep: str) -> DataFrame:
    """Convert sales to payment rows, retaining the extra columns in ``keep``. The payment date is the sale date."""
    renamed_df = sales.withColumnRenamed("id_theater_company", "id_theater")
    return renamed_df.select(F.to_date("sold_at").alias("dat"), *TICKETS.key, *keep)


def ticket_reconciliation(tables: Tables) -> DataFrame:
    """Return ticket keys that don't have exactly one ticket, one payment and one seat.

    The three tables are unioned and counted in a single aggregation to avoid joins.
    """
    seats = tables.ticket_show.withColumnRenamed("id_theater_company", "id_theater")
    union_df = (
        tables.tickets.select(*TICKETS.key, F.lit(True).alias("issued"))
        .unionByName(
            tables.payment_date.select(*TICKETS.key, F.col("dat").alias("paid")),
            allowMissingColumns=True,
        )
        .unionByName(
            seats.select(*TICKETS.key, F.col("dat").alias("seated")),
            allowMissingColumns=True,
        )
    )
    count_cols = {"n_tickets": "issued", "n_payments": "paid", "n_seats": "seated"}
    return (
        union_df.groupBy(*TICKETS.key)
        .agg(
            *(F.count(column).alias(name) for name, column in count_cols.items()),
            F.min("paid").alias("first_paid"),
            F.min("seated").alias("first_performance"),
        )
        .where(any_of(F.col(name) != 1 for name in count_cols))
    )
