"""Joins between seats, performances and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import coalesce_zero
from stagebook.operators.labels import rename_producer_id
from stagebook.sources.schemas import PERFORMANCE_KEY, TICKET_KEY


def sales_per_performance(seats: DataFrame) -> DataFrame:
    """Aggregate seats_sold and takings for every performance that has seats, scheduled or not."""
    return seats.groupBy(*PERFORMANCE_KEY).agg(
        F.count("*").alias("seats_sold"), F.sum("price_ticket").alias("takings")
    )


def with_sales(
    performances: DataFrame, seats: DataFrame, how: str = "left"
) -> DataFrame:
    """Add seats_sold and takings, defaulting to 0. Seats are pre-aggregated, so the join is one-to-one."""
    joined = performances.join(sales_per_performance(seats), list(PERFORMANCE_KEY), how)
    return joined.withColumns(
        {"seats_sold": coalesce_zero("seats_sold"), "takings": coalesce_zero("takings")}
    )


def with_first_payment(
    df: DataFrame, payments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add paid_on, the date of the earliest payment for each row's ticket.

    A ticket has only a few seats, so the join needs no skew handling and reuses the payment aggregation's shuffle.
    """
    first_payments = (
        rename_producer_id(payments)
        .groupBy(*TICKET_KEY)
        .agg(F.min("dat").alias("paid_on"))
    )
    return df.join(first_payments, list(TICKET_KEY), how).select(*df.columns, "paid_on")


def paid_seats(seats: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the paid seats with paid_on and lead_days, which is negative if paid after the performance."""
    return with_first_payment(seats, payments).withColumn(
        "lead_days", F.datediff("dat", "paid_on")
    )
