"""Dynamic pricing: last-minute discounts based on lead time and the number of seats already sold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import total
from stagebook.functions.fares import (
    FARES,
    STANDARD_DISCOUNTS,
    Discounts,
    Fares,
    get_fare,
)
from stagebook.operators.joins import with_match_flag
from stagebook.operators.ordering import find_large_groups, with_chunked_row_number
from stagebook.operators.seats import with_first_payment, with_sales
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import MONEY, PERFORMANCE_KEY, TOTAL

# A performance's seats are numbered in chunks, each covering one payment date and at most 2**16 ticket ids.
_CHUNK_ID_BITS = 16
_UNPAID_SENTINEL = 2**31 - 1


def with_discount(
    sales: DataFrame, discounts: Discounts = STANDARD_DISCOUNTS
) -> DataFrame:
    """Add factor and price_paid, rounded to cents, to sales that have lead_days and sold_before."""
    factor = discounts.factor(
        F.col("lead_days"), F.col("sold_before"), F.col("hall_capacity")
    )
    price_paid = F.round(F.col("price_ticket") * F.col("factor"), 2).cast(MONEY)
    return sales.withColumn("factor", factor).withColumn("price_paid", price_paid)


def dynamic_price(
    seats: DataFrame, payments: DataFrame, discounts: Discounts = STANDARD_DISCOUNTS
) -> DataFrame:
    """Return every paid seat with paid_on, lead_days, sold_before, factor and price_paid.

    Within a performance, the order of sale is determined by first payment date, then by ticket id
    and list price. Unpaid seats are neither priced nor counted.
    """
    return price_seats_in_order(
        with_first_payment(seats.drop("price_paid"), payments), discounts=discounts
    )


def find_skewed_performances(seats: DataFrame) -> DataFrame:
    """Find performances with too many seats for one task, materialized so that Spark knows the result is small."""
    return materialize(find_large_groups(seats, PERFORMANCE_KEY))


def price_seats_in_order(
    seats: DataFrame,
    partition_cols: Sequence[str] = PERFORMANCE_KEY,
    discounts: Discounts = STANDARD_DISCOUNTS,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Price seats that already have paid_on, as in ``dynamic_price``. price_paid is null where paid_on is null.

    If ``crowded`` lists the skewed performances, only those are chunked, giving the same prices with less shuffling.
    """
    chunk_keys = [
        F.coalesce(F.unix_date("paid_on"), F.lit(_UNPAID_SENTINEL)),
        F.shiftright("id_ticket", _CHUNK_ID_BITS),
    ]
    tiebreakers = ["id_ticket", "price_ticket"]
    # Ordering by every column lets the seat rows and the chunk sizes reuse the same shuffle.
    tiebreakers += [
        column
        for column in seats.columns
        if column not in (*partition_cols, "paid_on", *tiebreakers)
    ]
    if crowded is not None:
        seats, chunk_keys = with_match_flag(seats, crowded, "_crowded"), [
            F.when(F.col("_crowded"), key) for key in chunk_keys
        ]
    ranked_df = with_chunked_row_number(
        seats,
        partition_cols,
        chunk_keys,
        [F.asc_nulls_last("paid_on"), *tiebreakers],
        "turn",
    ).drop("_crowded")
    inputs_df = ranked_df.withColumns(
        {"lead_days": F.datediff("dat", "paid_on"), "sold_before": F.col("turn") - 1}
    )
    priced_df = with_discount(inputs_df.drop("turn"), discounts)
    return priced_df.withColumn(
        "price_paid", F.when(F.isnotnull("paid_on"), F.col("price_paid"))
    )


def price_quotes(
    performances: DataFrame,
    seats: DataFrame,
    today: date,
    fares: Fares = FARES,
    discounts: Discounts = STANDARD_DISCOUNTS,
) -> DataFrame:
    """Quote the next seat's price as of ``today``, per status, for each upcoming performance with seats left."""
    is_upcoming = F.col("dat") >= today
    on_sale_df = with_sales(
        performances.where(is_upcoming), seats.where(is_upcoming)
    ).where("seats_sold < hall_capacity")
    quotes_df = on_sale_df.select(
        *PERFORMANCE_KEY,
        F.datediff("dat", F.lit(today)).alias("lead_days"),
        F.col("seats_sold").alias("sold_before"),
        F.explode(F.lit(list(fares))).alias("status"),
    )
    return with_discount(
        quotes_df.withColumn("price_ticket", get_fare(F.col("status"), fares)),
        discounts,
    )


def discount_cost(
    seats: DataFrame, payments: DataFrame, discounts: Discounts = STANDARD_DISCOUNTS
) -> DataFrame:
    """Aggregate paid-seat revenue at list price and after discounts, by hall and performance month."""
    return (
        dynamic_price(seats, payments, discounts)
        .groupBy("id_theater_hall", F.trunc("dat", "month").alias("month"))
        .agg(
            F.count("*").alias("seats"),
            total("price_ticket").alias("list_takings"),
            total("price_paid").alias("discounted_takings"),
        )
        .withColumn(
            "forgone", (F.col("list_takings") - F.col("discounted_takings")).cast(TOTAL)
        )
    )
