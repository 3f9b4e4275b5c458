"""Ticket sales reports: prices, tariffs and box-office totals."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import total
from stagebook.operators.joins import join_aggregate
from stagebook.operators.labels import (
    get_show_company_labels,
    rename_producer_id,
    get_company_labels,
    get_room_labels,
)
from stagebook.operators.seats import sales_per_performance
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import ROOM_KEY, SHOW_KEY
from stagebook.sources.tables import Tables


def ticket_prices_on(seats: DataFrame, day: date) -> DataFrame:
    """Return the list price of every seat sold for performances on ``day``, highest first."""
    # Price has low cardinality; adding the ticket id to the sort key spreads each price across partitions.
    return (
        seats.where(F.col("dat") == day)
        .orderBy(F.desc("price_ticket"), "id_ticket")
        .select("price_ticket")
    )


def tickets_by_price(tables: Tables) -> DataFrame:
    """Count tickets per show label, company label, date and seat price."""
    return _aggregate_by_labels(
        tables, _count_tickets(tables, "price_ticket"), "price_ticket"
    )


def tickets_by_tariff(tables: Tables) -> DataFrame:
    """Count tickets per show label, company label, date and tariff label."""
    return _aggregate_by_labels(
        tables, _count_tickets(tables, "label_ticket"), "label_ticket"
    )


def tickets_by_price_and_by_tariff(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return both the price and tariff reports, joining seats to tickets only once."""
    counts = materialize(_count_tickets(tables, "price_ticket", "label_ticket"))
    return _aggregate_by_labels(tables, counts, "price_ticket"), _aggregate_by_labels(
        tables, counts, "label_ticket"
    )


def _count_tickets(tables: Tables, *group_columns: str) -> DataFrame:
    """Count seats per show, date and ``group_columns``. A seat counts once per price its ticket was issued at."""
    joined = tables.ticket_show.join(
        rename_producer_id(tables.tickets).drop("price_ticket"),
        ["id_ticket", *SHOW_KEY],
    )
    return joined.groupBy(*SHOW_KEY, "dat", *group_columns).agg(
        F.count("*").alias("n_tickets")
    )


def _aggregate_by_labels(
    tables: Tables, counts: DataFrame, group_column: str
) -> DataFrame:
    return (
        counts.join(get_show_company_labels(tables), list(SHOW_KEY))
        .groupBy("show_label", "company_label", "dat", group_column)
        .agg(F.sum("n_tickets").alias("n_tickets"))
        .orderBy(
            F.desc_nulls_first("show_label"),
            F.desc_nulls_first(group_column),
            "company_label",
            "dat",
        )
    )


def tickets_sold_if_funded(
    tables: Tables, expected_revenue: Decimal, theater: str | None = None
) -> DataFrame:
    """Count seats sold per host and date, for hosts whose budget is at least the expected revenue.

    Seats are joined to halls on id alone, so each counts once for every room of its hall.
    """
    room_counts = tables.theater_hall.groupBy("id_theater").agg(
        F.count("*").alias("rooms")
    )
    hosts = (
        get_company_labels(tables, theater)
        .where(F.col("budget") >= expected_revenue)
        .join(room_counts, "id_theater")
    )
    seat_counts = tables.ticket_show.groupBy(
        F.col("id_theater_hall").alias("id_theater"), "dat"
    ).count()
    return join_aggregate(seat_counts, hosts, ["id_theater"]).select(
        "id_theater",
        "company_label",
        "dat",
        (F.col("count") * F.col("rooms")).alias("n_tickets"),
    )


def box_office_rollup(tables: Tables) -> DataFrame:
    """Roll up seats sold, revenue and performance counts at the network, city, hall and hall-year levels."""
    level = (
        F.when(F.grouping("city") == 1, "network")
        .when(F.grouping("id_theater_hall") == 1, "city")
        .when(F.grouping("year") == 1, "hall")
        .otherwise("hall_year")
    )
    return (
        sales_per_performance(tables.ticket_show)
        .join(get_room_labels(tables), list(ROOM_KEY), "left")
        .withColumn("year", F.year("dat"))
        .rollup("city", "id_theater_hall", "year")
        .agg(
            level.alias("level"),
            F.sum("seats_sold").alias("seats"),
            total("takings").alias("takings"),
            F.count("*").alias("performances"),
        )
        .select(
            "level",
            "city",
            "id_theater_hall",
            "year",
            "seats",
            "takings",
            "performances",
        )
    )
