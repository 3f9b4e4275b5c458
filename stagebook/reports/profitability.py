"""Exact profit and loss per performance and show, and settlements between theatres."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import (
    is_home_performance,
    booked_amounts,
    coalesce_zero,
    producer_net,
    signed_amounts,
    total,
)
from stagebook.functions.fares import FULL_FARE
from stagebook.operators.ordering import has_large_group, with_row_number
from stagebook.operators.seats import with_sales
from stagebook.sources.schemas import PERFORMANCE_KEY, SHOWS, TOTAL
from stagebook.sources.tables import Tables


def performance_pnl(tables: Tables) -> DataFrame:
    """Compute income, costs and balance per performance and role, using only that performance's sales.

    A home performance has the single role ``home``; an away one has ``producer`` and ``host``. A
    null amount propagates to the costs and balance of the roles that depend on it.
    """

    def build_role_struct(role: str, income: Column, costs: Column) -> Column:
        return F.struct(
            F.lit(role).alias("role"),
            income.cast(TOTAL).alias("income"),
            costs.cast(TOTAL).alias("costs"),
        )

    revenue = F.col("takings")
    roles = F.when(
        is_home_performance(),
        F.array(build_role_struct("home", revenue, producer_net())),
    ).otherwise(
        F.array(
            build_role_struct("producer", F.lit(0), producer_net()),
            build_role_struct("host", revenue, -F.col("global_price")),
        )
    )
    return (
        with_sales(
            tables.representation.withColumns(signed_amounts()), tables.ticket_show
        )
        .select(*PERFORMANCE_KEY, F.inline(roles))
        .withColumn("balance", (F.col("income") + F.col("costs")).cast(TOTAL))
    )


def break_even_prices(performances: DataFrame, price: Decimal = FULL_FARE) -> DataFrame:
    """Compute each performance's break-even point for the theatre that receives its ticket revenue.

    to_recover is the company's fees and staging costs at home, or the price paid by the host when away.
    sold_out_price is the lowest break-even ticket price at full capacity, null for a hall without seats.
    seats_needed is the break-even seat count at ``price``. A null amount makes all three null.
    """
    to_recover = (
        F.when(is_home_performance(), -producer_net())
        .otherwise(F.col("global_price"))
        .cast(TOTAL)
    )
    cost_per_seat = F.when(
        F.col("hall_capacity") > 0, to_recover / F.col("hall_capacity")
    )
    return performances.withColumns(signed_amounts()).select(
        *PERFORMANCE_KEY,
        to_recover.alias("to_recover"),
        F.ceil(cost_per_seat, 2).cast(TOTAL).alias("sold_out_price"),
        F.ceil(to_recover / F.lit(price)).cast("bigint").alias("seats_needed"),
    )


def show_profitability(tables: Tables) -> DataFrame:
    """Compute each show's lifetime attendance and profit, ranked by producer profit within its company."""
    revenue = F.col("takings")
    metrics = {
        "performances": F.count("*"),
        "seats_offered": F.sum("hall_capacity"),
        "seats_sold": F.sum("seats_sold"),
        "producer_result": total(
            producer_net() + F.when(is_home_performance(), revenue).otherwise(0)
        ),
        "hosts_result": total(
            F.when(~is_home_performance(), revenue - F.col("global_price"))
        ),
    }
    show_metrics = (
        with_sales(
            tables.representation.withColumns(booked_amounts()), tables.ticket_show
        )
        .groupBy("id_show", F.col("id_theater_company").alias("id_theater"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    shows = tables.shows.join(show_metrics, list(SHOWS.key), "left").select(
        *SHOWS.key, *(coalesce_zero(name).alias(name) for name in metrics)
    )
    needs_split = has_large_group(tables.shows, ["id_theater"])
    ranked = with_row_number(
        shows,
        ["id_theater"],
        [F.desc("producer_result"), "id_show"],
        "place",
        split=needs_split,
    )
    return ranked.withColumn("place", F.col("place").cast("int"))


def theater_settlement(performances: DataFrame) -> DataFrame:
    """Compute the gross and net amounts owed for away performances, per year and pair of theatres."""
    host = F.col("id_theater_hall")
    producer = F.col("id_theater_company")
    price = F.abs("global_price")
    return (
        performances.where(~is_home_performance())
        .groupBy(
            F.year("dat").alias("year"),
            F.least(host, producer).alias("theater_a"),
            F.greatest(host, producer).alias("theater_b"),
        )
        .agg(
            F.count("*").alias("performances"),
            total(F.when(host < producer, price)).alias("a_owes"),
            total(F.when(host > producer, price)).alias("b_owes"),
        )
        .withColumn("net", (F.col("a_owes") - F.col("b_owes")).cast(TOTAL))
    )
