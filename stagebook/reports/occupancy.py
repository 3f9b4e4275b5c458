"""Hall occupancy reports: load factors, unsold dates and seat inventory exceptions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.conditions import first_matching_label
from stagebook.operators.joins import join_aggregate
from stagebook.operators.labels import get_company_labels, get_room_labels
from stagebook.operators.seats import sales_per_performance, with_sales
from stagebook.sources.schemas import PERFORMANCE_KEY, ROOM_KEY
from stagebook.sources.tables import Tables

# Decimal scale for load factor division. Rounding off the last digit before rounding to two decimals
# removes the division error, so a mean such as (1/3 + 1/6) / 4 evaluates to exactly 0.125.
_LOAD_DECIMALS = 25


def hall_load_factor(tables: Tables) -> DataFrame:
    """Return each hall's mean share of seats sold over performances with sales, in descending order."""
    load_factors = _compute_hall_load_factors(
        tables, sales_per_performance(tables.ticket_show)
    )
    return load_factors.drop("performances", "unsold").orderBy(
        F.desc_nulls_first("average_load_factor"), "id_theater_hall"
    )


def hall_load_factor_all(tables: Tables) -> DataFrame:
    """Return each hall's mean share of seats sold over all scheduled performances, including unsold ones."""
    return _compute_hall_load_factors(
        tables, with_sales(tables.representation, tables.ticket_show)
    )


def _compute_hall_load_factors(tables: Tables, performances: DataFrame) -> DataFrame:
    """Compute the unweighted mean load factor per hall id, one row per label. The mean excludes capacity 0."""
    per_room = performances.groupBy(*ROOM_KEY).agg(
        F.count("*").alias("performances"),
        F.count_if(F.col("seats_sold") == 0).alias("unsold"),
        F.sum("seats_sold").cast(f"decimal(38,{_LOAD_DECIMALS})").alias("seats_sold"),
    )
    load_factor_sum = F.sum(F.try_divide("seats_sold", "hall_capacity"))
    load_factor_count = F.sum(
        F.when(F.col("hall_capacity") != 0, F.col("performances"))
    )
    mean = F.round(load_factor_sum / load_factor_count, _LOAD_DECIMALS - 1)
    per_hall = per_room.groupBy("id_theater_hall").agg(
        F.sum("performances").alias("performances"),
        F.sum("unsold").alias("unsold"),
        F.round(mean, 2).cast("decimal(12,2)").alias("average_load_factor"),
    )
    return join_aggregate(
        get_room_labels(tables).select("id_theater_hall", "hall_label").distinct(),
        per_hall,
        ["id_theater_hall"],
    )


def first_unsold_date(
    tables: Tables, theater: str | None = None, budget_below: Decimal | None = None
) -> DataFrame:
    """Return the first date on which each company's hall had a performance but no seats sold for any show.

    ``theater`` filters companies by label, and ``budget_below`` by their stored budget.
    """
    hall_date_key = ["id_theater_hall", "dat"]
    scheduled_dates = tables.representation.select(*hall_date_key).distinct()
    dates_with_sales = tables.ticket_show.select(*hall_date_key).distinct()
    first_unsold_dates = (
        scheduled_dates.join(dates_with_sales, hall_date_key, "left_anti")
        .groupBy(F.col("id_theater_hall").alias("id_theater"))
        .agg(F.min("dat").alias("first_unsold_date"))
    )
    hosts = get_company_labels(tables, theater).join(
        tables.theater_hall.select("id_theater").distinct(), "id_theater"
    )
    if budget_below is not None:
        hosts = hosts.where(F.col("budget") < budget_below)
    return hosts.join(first_unsold_dates, "id_theater").select(
        "id_theater", "company_label", "first_unsold_date"
    )


def seat_inventory_exceptions(tables: Tables) -> DataFrame:
    """Return performances that are ``unscheduled`` despite having sales, ``unsold`` or ``oversold``."""
    schedule = tables.representation.withColumn("scheduled", F.lit(True))
    finding = first_matching_label(
        {
            "unscheduled": F.isnull("scheduled"),
            "unsold": F.col("seats_sold") == 0,
            "oversold": F.col("seats_sold") > F.col("hall_capacity"),
        }
    )
    return (
        with_sales(schedule, tables.ticket_show, "full")
        .select(*PERFORMANCE_KEY, finding.alias("finding"), "seats_sold", "takings")
        .where(F.isnotnull("finding"))
    )
