"""Compute the table changes for accepted sales. Shared by batch ingestion, streaming and replay."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagebook.operators.joins import join_aggregate, semi_join_history
from stagebook.operators.seats import with_first_payment
from stagebook.rules.pricing import find_skewed_performances, price_seats_in_order
from stagebook.rules.sales import to_payment_rows, tickets_of
from stagebook.sources.books import Books, get_revisions_table
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    PAYMENT_DATE,
    PERFORMANCE_KEY,
    SEAT_KEY,
    TICKET_KEY,
    TICKET_SHOW,
    TICKETS,
    Table,
)

STEP = "step"


class SeatingResult(NamedTuple):
    """The ``additions`` to each table, and all ``seats`` of the performances affected by each step.

    Seats carry paid_on and price_paid as of their step; is_new marks those inserted in that step.
    """

    additions: dict[Table, DataFrame]
    seats: DataFrame


def compute_seating(
    books: Books, sales: DataFrame, num_steps: int = 1
) -> SeatingResult:
    """Compute the tickets, payments, seats and price revisions for accepted sales, without writing them.

    Each sale has a ``step`` below ``num_steps``, and each output row carries the step that produced it. After a step,
    every paid seat of the affected performances has its ``dynamic_price``, so a late-arriving sale reprices
    other seats. A seat or payment that was stored before its ticket isn't inserted again.
    """
    seats = materialize(_get_affected_seats(books, sales))
    ticket_keys = seats.withColumnRenamed("id_theater_company", "id_theater")
    stored_payments = materialize(
        semi_join_history(ticket_keys, books.read(PAYMENT_DATE), TICKETS.key)
    )
    priced = materialize(_price_seats_by_step(seats, stored_payments, sales))

    previous_price = F.lag("price_paid").over(
        Window.partitionBy(*SEAT_KEY).orderBy(STEP)
    )
    with_previous_price = (
        priced.withColumn("price_before", F.coalesce(previous_price, "price_before"))
        if num_steps > 1
        else priced
    )
    repriced = with_previous_price.where(
        ~F.col("is_new") & ~F.col("price_paid").eqNullSafe(F.col("price_before"))
    )
    additions = {
        TICKETS: tickets_of(sales, STEP),
        PAYMENT_DATE: to_payment_rows(sales, STEP).join(
            stored_payments, list(PAYMENT_DATE.key), "left_anti"
        ),
        TICKET_SHOW: priced.where("is_new"),
        get_revisions_table(TICKET_SHOW): repriced.withColumn(
            "revision", F.col(STEP) + books.take_revisions(num_steps)
        ),
    }
    return SeatingResult(additions, priced)


def _get_affected_seats(books: Books, sales: DataFrame) -> DataFrame:
    """Return the new and stored seats of each performance affected by the sales, with the ``steps`` that affect it.

    A sale also pays for any stored seat on the same ticket, which may belong to another performance.
    """
    stored_seats = books.read(TICKET_SHOW)
    matched_seats = semi_join_history(sales, stored_seats.select(*SEAT_KEY), TICKET_KEY)
    matched_seats = matched_seats.join(
        sales.select(*TICKET_KEY, STEP), list(TICKET_KEY)
    ).select(*SEAT_KEY, STEP, F.lit(False))
    candidate_seats = sales.select(*SEAT_KEY, STEP, F.lit(True).alias("is_new")).union(
        matched_seats
    )
    affected = materialize(
        candidate_seats.groupBy(*SEAT_KEY, STEP).agg(
            F.bool_and("is_new").alias("is_new")
        )
    )
    performance_seats = semi_join_history(
        affected, stored_seats, PERFORMANCE_KEY
    ).withColumnRenamed("price_paid", "price_before")
    seats = performance_seats.withColumn("is_new", F.lit(False))
    seats = seats.unionByName(
        affected.where("is_new").drop(STEP), allowMissingColumns=True
    )
    return join_aggregate(
        seats,
        affected.groupBy(*PERFORMANCE_KEY).agg(F.collect_set(STEP).alias("steps")),
        PERFORMANCE_KEY,
    )


def _price_seats_by_step(
    seats: DataFrame, stored_payments: DataFrame, sales: DataFrame
) -> DataFrame:
    ticket_sales = sales.select(
        *TICKET_KEY, F.col("paid_on").alias("sold_on"), F.col(STEP).alias("sold_in")
    )
    is_sold_by_step = F.col("sold_in") <= F.col(STEP)
    seats_as_of_step = (
        with_first_payment(seats, stored_payments, "left")
        .join(ticket_sales, list(TICKET_KEY), "left")
        .withColumn(STEP, F.explode("steps"))
        .where(~F.col("is_new") | is_sold_by_step)
        .select(
            *SEAT_KEY,
            STEP,
            "price_before",
            F.least("paid_on", F.when(is_sold_by_step, F.col("sold_on"))).alias(
                "paid_on"
            ),
            (F.col("is_new") & (F.col("sold_in") == F.col(STEP))).alias("is_new"),
        )
    )
    return price_seats_in_order(
        seats_as_of_step,
        [*PERFORMANCE_KEY, STEP],
        crowded=find_skewed_performances(seats),
    )
