"""Streaming transformations and batch handlers for live budgets, monthly revenue and unpaid seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.functions.amounts import total
from stagebook.operators.joins import semi_join_history
from stagebook.operators.labels import rename_producer_id
from stagebook.operators.seats import with_first_payment
from stagebook.sources.books import Books, collect_partitions
from stagebook.sources.schemas import (
    ID,
    PAYMENT_DATE,
    SEAT_KEY,
    THEATER_COMPANY,
    TICKET_KEY,
    TICKET_SHOW,
    TICKETS,
    TOTAL,
    Table,
)

LIVE_BUDGETS = Table(
    "live_budgets",
    {"id_theater": ID, "budget": TOTAL, "last_posting": "date"},
    key=("id_theater",),
)
CLOSED_MONTHS = Table(
    "closed_months",
    {"id_theater": ID, "dat": "date", "seats": "bigint", "amount": TOTAL},
    key=("id_theater", "dat"),
)

# Tickets sold together have nearby ids, so partitioning by id range limits the partitions a batch touches.
_TICKET_PARTITION_EXPR = "pmod(shiftright(id_ticket, 16), 1024)"
PAYMENTS_SEEN = Table(
    "payments_seen",
    PAYMENT_DATE.columns,
    key=(*TICKETS.key, "dat"),
    partition=_TICKET_PARTITION_EXPR,
)
UNPAID_SEATS = Table(
    "unpaid_seats",
    {**TICKET_SHOW.columns, "paid_on": "date", "days_late": "int"},
    key=SEAT_KEY,
    partition=_TICKET_PARTITION_EXPR,
)

# By default Spark filters late rows using the previous batch's watermark, which would let a closed
# month accept rows for one more batch.
STRICT_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

_SECONDS_PER_DAY = 86_400


def aggregate_budget_changes(
    donations: DataFrame, performances: DataFrame, seats: DataFrame
) -> DataFrame:
    """Aggregate each theatre's running net change and last posting date, for a stream in update mode."""
    performance_postings = postings.performance_entries(performances).select(
        *postings.POSTING_COLUMNS
    )
    dated_postings = performance_postings.unionByName(postings.seat_entries(seats))
    undated_postings = donations.select(
        "id_theater", F.col("price_donation").alias("amount")
    )
    return postings.sum_per_theater(
        dated_postings.unionByName(undated_postings, allowMissingColumns=True)
    )


def initialize_live_budgets(books: Books) -> None:
    """Initialize the live budgets from the opening balances if the table doesn't exist yet."""
    if not books.holds(LIVE_BUDGETS):
        books.append(
            LIVE_BUDGETS,
            _read_companies_with_opening_balance(books).withColumnRenamed(
                "budget_month", "last_posting"
            ),
        )
        books.commit()


def upsert_budgets(books: Books, changes: DataFrame) -> None:
    """Set the live budget of each changed theatre to its opening balance plus its running net change."""
    updated_budgets = changes.join(
        _read_companies_with_opening_balance(books), "id_theater"
    ).select(
        "id_theater",
        (F.col("budget") + F.col("change")).alias("budget"),
        F.greatest("budget_month", "last_posting").alias("last_posting"),
    )
    books.update(LIVE_BUDGETS, updated_budgets)


def _read_companies_with_opening_balance(books: Books) -> DataFrame:
    return postings.with_opening_balance(books.read(THEATER_COMPANY))


def aggregate_monthly_revenue(seats: DataFrame) -> DataFrame:
    """Aggregate seats and revenue per hall and month, emitting each month once a seat for a later one arrives.

    Streaming windows have a fixed length and months don't, so each calendar month is mapped to one day
    of synthetic event time. Closed months are evicted from state, and late rows for them are dropped.
    """
    month_index = (F.year("dat").cast("bigint") - 1) * 12 + F.month("dat")
    seat_events = seats.select(
        F.col("id_theater_hall").alias("id_theater"),
        "price_ticket",
        F.timestamp_seconds(month_index * _SECONDS_PER_DAY).alias("month_clock"),
    )
    window_month_index = (F.unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
    next_month_start = F.add_months(
        F.lit("0001-01-01").cast("date"), window_month_index
    )
    return (
        seat_events.withWatermark("month_clock", "0 seconds")
        .groupBy("id_theater", F.window("month_clock", "1 day"))
        .agg(F.count("*").alias("seats"), total("price_ticket").alias("amount"))
        .select("id_theater", next_month_start.alias("dat"), "seats", "amount")
    )


def post_closed_months(books: Books, closed: DataFrame) -> None:
    """Append the closed months from ``aggregate_monthly_revenue`` for halls that have a company."""
    books.append(
        CLOSED_MONTHS, postings.filter_by_companies(closed, books.read(THEATER_COMPANY))
    )


def union_seats_and_payments(seats: DataFrame, payments: DataFrame) -> DataFrame:
    """Union the seat and payment streams, adding an ``is_payment`` flag to distinguish their rows."""
    return seats.withColumn("is_payment", F.lit(False)).unionByName(
        payments.withColumn("is_payment", F.lit(True)), allowMissingColumns=True
    )


def update_unpaid_seats(books: Books, arrivals: DataFrame) -> None:
    """Update the seats not paid by their performance date, given a batch from ``union_seats_and_payments``.

    A ticket's first payment date can only move earlier, so a removed seat never becomes unpaid again
    and needs no state. New seats are joined to the full payment history, and existing unpaid seats
    to new payments only. Only the partitions containing the batch's tickets are read and rewritten.
    """
    affected_partitions = collect_partitions(UNPAID_SEATS, arrivals)
    new_seats = arrivals.where(~F.col("is_payment")).select(*SEAT_KEY)
    existing_payments = semi_join_history(
        new_seats,
        rename_producer_id(books.read(PAYMENTS_SEEN, affected_partitions)),
        TICKET_KEY,
    )
    new_payments = rename_producer_id(
        books.append(PAYMENTS_SEEN, arrivals.where(F.col("is_payment")))
    )
    existing_seats = books.read(UNPAID_SEATS, affected_partitions).select(
        *SEAT_KEY, F.col("paid_on").alias("paid_before")
    )
    updated_seats = with_first_payment(existing_seats, new_payments, "left").select(
        *SEAT_KEY, F.least("paid_on", "paid_before").alias("paid_on")
    )
    all_seats = updated_seats.unionByName(
        with_first_payment(
            new_seats, existing_payments.unionByName(new_payments), "left"
        )
    )
    unpaid_seats = all_seats.where(
        F.isnull("paid_on") | (F.col("paid_on") > F.col("dat"))
    )
    books.replace_partitions(
        UNPAID_SEATS,
        affected_partitions,
        unpaid_seats.withColumn("days_late", F.datediff("paid_on", "dat")),
    )
