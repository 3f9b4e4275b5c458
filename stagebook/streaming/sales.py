"""Streaming transformations and batch handlers for sales: revenue, pricing, sell-out alerts and weekly rankings.

Per-performance state is stored in tables and updated with joins and ranking rather than per-key
callbacks, so the work stays distributed even when sales are skewed towards one performance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import coalesce_zero, total
from stagebook.operators.joins import (
    anti_join,
    join_aggregate,
    with_match_flag,
    semi_join_history,
)
from stagebook.operators.ordering import has_large_group, with_row_number, top_per_group
from stagebook.operators.seats import sales_per_performance
from stagebook.plans.intake import record_sales, filter_unprocessed
from stagebook.rules.pricing import with_discount
from stagebook.sources.books import Books, collect_partitions
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    ID,
    MONEY,
    PERFORMANCE_COLUMNS,
    PERFORMANCE_KEY,
    SHOW_KEY,
    TICKET_SHOW,
    TOTAL,
    Table,
)
from stagebook.sources.tables import read_table

PERFORMANCE_REVENUE = Table(
    "performance_takings",
    PERFORMANCE_COLUMNS
    | dict.fromkeys(("seats", "new_seats", "paid_seats"), "bigint")
    | dict.fromkeys(("list_takings", "discounted_takings"), TOTAL),
    key=PERFORMANCE_KEY,
)
PRICED_SALES = Table(
    "priced_sales",
    {
        "seq": ID,
        "lead_days": "int",
        "sold_before": "bigint",
        "factor": "decimal(3,2)",
        "price_paid": MONEY,
    },
    key=("seq",),
)
SEAT_COUNTS = Table("seat_counts", {**PERFORMANCE_COLUMNS, "seats_sold": "bigint"})
COUNTED_TICKETS = Table(
    "counted_tickets",
    {**PERFORMANCE_COLUMNS, "id_ticket": ID},
    key=(*PERFORMANCE_KEY, "id_ticket"),
    partition="10 * year(dat) + quarter(dat)",
)
SELL_OUT_ALERTS = Table(
    "sell_out_alerts",
    {**PERFORMANCE_COLUMNS, "seq": ID, "days_ahead": "int"},
    key=PERFORMANCE_KEY,
)
WEEKLY_CHART = Table(
    "weekly_chart",
    {"week_start": "date", "place": "int", "id_show": ID, "id_theater_company": ID}
    | {"n_sales": "bigint", "takings": TOTAL},
    key=("week_start", "place"),
)


def update_takings(books: Books, sales: DataFrame) -> None:
    """Record new sales and upsert the revenue of the affected performances.

    A performance is inserted on its first accepted sale.
    """
    accepted_sales, seats = record_sales(books, sales)
    current_totals = seats.groupBy(*PERFORMANCE_KEY).agg(
        F.count("*").alias("seats"),
        F.count_if("is_new").alias("added"),
        F.count("paid_on").alias("paid_seats"),
        total(F.when(F.isnotnull("paid_on"), F.col("price_ticket"))).alias(
            "list_takings"
        ),
        total("price_paid").alias("discounted_takings"),
    )
    existing_counts = books.read(PERFORMANCE_REVENUE).select(
        *PERFORMANCE_KEY, F.col("new_seats").alias("added_before")
    )
    revenue = materialize(
        with_match_flag(
            current_totals,
            accepted_sales.select(*PERFORMANCE_KEY).distinct(),
            "has_sale",
        )
        .join(
            semi_join_history(seats, existing_counts, PERFORMANCE_KEY),
            list(PERFORMANCE_KEY),
            "left",
        )
        .withColumn("new_seats", coalesce_zero("added_before") + F.col("added"))
    )
    if books.holds(PERFORMANCE_REVENUE):
        books.update(PERFORMANCE_REVENUE, revenue.where(F.isnotnull("added_before")))
    books.append(
        PERFORMANCE_REVENUE, revenue.where(F.isnull("added_before") & F.col("has_sale"))
    )


def price_sales(books: Books, sales: DataFrame) -> None:
    """Price each new sale once, counting source seats and earlier sales as already sold.

    Seat counts are initialized from the source once, and each batch appends its own counts.
    """
    if not books.holds(SEAT_COUNTS):
        books.append(SEAT_COUNTS, sales_per_performance(_read_source_seats(books)))
    valid_sales = filter_unprocessed(books, sales, PRICED_SALES).dropna(
        subset=["sold_at", "price_ticket", *PERFORMANCE_KEY]
    )
    new_sales = valid_sales.select(
        "seq",
        *PERFORMANCE_KEY,
        "price_ticket",
        _days_until_performance().alias("lead_days"),
    ).distinct()
    existing_counts = semi_join_history(sales, books.read(SEAT_COUNTS), PERFORMANCE_KEY)
    seat_totals = existing_counts.groupBy(*PERFORMANCE_KEY).agg(
        F.sum("seats_sold").alias("seats_sold")
    )
    numbered_sales = _number_by_arrival(
        join_aggregate(new_sales, seat_totals, PERFORMANCE_KEY, "left"), sales
    )
    priced_sales = with_discount(
        numbered_sales.withColumn(
            "sold_before", coalesce_zero("seats_sold") + F.col("turn") - 1
        )
    )
    books.append_all(
        {PRICED_SALES: priced_sales, SEAT_COUNTS: sales_per_performance(new_sales)}
    )


def alert_sell_outs(books: Books, sales: DataFrame) -> None:
    """Count distinct tickets per performance and emit an alert for the one that reaches hall capacity.

    ``COUNTED_TICKETS`` is initialized from the source seats. It is partitioned by performance quarter and
    sorted by date, so a batch reads only its own performance dates and appends only its new tickets.
    """
    if not books.holds(COUNTED_TICKETS):
        books.append(COUNTED_TICKETS, _read_source_seats(books))
    tickets = materialize(_get_cumulative_tickets(books, sales))
    new_tickets = tickets.where(F.col("is_new"))
    newly_sold_out = (
        tickets.groupBy(*PERFORMANCE_KEY)
        .agg(
            (F.col("hall_capacity") - F.count_if(~F.col("is_new"))).alias("free"),
            F.count_if("is_new").alias("sold"),
        )
        .where(F.col("free").between(1, F.col("sold")))
    )
    alerts = _number_by_arrival(
        join_aggregate(new_tickets, newly_sold_out, PERFORMANCE_KEY), sales
    ).where(F.col("turn") == F.col("free"))
    books.append_all({COUNTED_TICKETS: new_tickets, SELL_OUT_ALERTS: alerts})


def _get_cumulative_tickets(books: Books, sales: DataFrame) -> DataFrame:
    """Return all distinct tickets to date for the performances in a batch.

    New tickets are flagged ``is_new`` and carry the ``seq`` and ``days_ahead`` of their first sale.
    """
    key = COUNTED_TICKETS.key
    valid_sales = sales.dropna(subset=list(key)).where(F.col("hall_capacity") >= 1)
    existing_tickets = books.read(
        COUNTED_TICKETS, collect_partitions(COUNTED_TICKETS, valid_sales)
    )
    return (
        valid_sales.select(*key, "seq", _days_until_performance().alias("days_ahead"))
        .unionByName(
            semi_join_history(valid_sales, existing_tickets, PERFORMANCE_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*key)
        .agg(
            F.bool_and(F.isnotnull("seq")).alias("is_new"),
            F.min("seq").alias("seq"),
            F.min_by("days_ahead", "seq").alias("days_ahead"),
        )
    )


def aggregate_weekly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate running sales counts and revenue per week and show, for a stream in update mode.

    There is no watermark, because a sale must count towards its own week however late it arrives.
    """
    return (
        sales.dropna(subset=["sold_at", *SHOW_KEY])
        .select(
            "seq",
            F.trunc(F.to_date("sold_at"), "week").alias("week_start"),
            *SHOW_KEY,
            "price_ticket",
        )
        .dropDuplicates(["seq"])
        .groupBy("week_start", *SHOW_KEY)
        .agg(F.count("*").alias("n_sales"), total("price_ticket").alias("takings"))
    )


def update_chart(books: Books, changed: DataFrame, k: int) -> None:
    """Merge updated totals from ``aggregate_weekly_sales`` into each week's top ``k`` ranking.

    Totals only increase, so an unranked show whose total hasn't changed can't enter the top ``k``.
    """
    unchanged = anti_join(
        books.read(WEEKLY_CHART).drop("place"), changed, ["week_start", *SHOW_KEY]
    )
    candidates = unchanged.unionByName(changed)
    books.replace(
        WEEKLY_CHART,
        top_per_group(candidates, ["week_start"], [F.desc("n_sales"), *SHOW_KEY], k),
    )


def _days_until_performance() -> Column:
    return F.datediff("dat", F.to_date("sold_at"))


def _read_source_seats(books: Books) -> DataFrame:
    """Read the seats sold before the feed began from the source, as ``books`` may also contain feed seats."""
    return read_table(books.spark, books.source, TICKET_SHOW)


def _number_by_arrival(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a per-performance row number, in arrival order, to rows derived from the ``sales`` batch."""
    return with_row_number(
        df,
        PERFORMANCE_KEY,
        ["seq"],
        "turn",
        split=has_large_group(sales, PERFORMANCE_KEY),
    )
