"""The six standard balance reports: show profitability for sold-out and actual ticket sales.

These reports keep the conventions that their consumers expect. Shows and companies are identified by
label. Amounts keep their stored signs. Halls are joined on id alone, so income is counted once for
each room of the hall. The ``actual_*`` reports compare a hall's revenue for one day with its
performances on any date. Use ``profitability.performance_pnl`` for the strict figures.

Where those conventions imply a many-to-many join between a hall's seats and performances, both sides
are pre-aggregated to a sum and a count and then multiplied, which avoids the join fan-out.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import is_home_performance, producer_net, staging_costs
from stagebook.functions.conditions import matches_values
from stagebook.functions.fares import FULL_FARE
from stagebook.operators.joins import join_aggregate
from stagebook.operators.labels import get_show_company_labels, get_room_labels
from stagebook.operators.ordering import top_per_group
from stagebook.sources.schemas import AMOUNTS, SHOW_KEY, TOTAL
from stagebook.sources.tables import Tables

_LABELS = ("show_label", "company_label")
_HALL = "id_theater_hall"


def sold_out_home(
    tables: Tables,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
    price: Decimal = FULL_FARE,
) -> DataFrame:
    """Compute a company's balance for a performance in its own hall, assuming every seat sells at ``price``."""
    projected_income = (
        _select_performances(
            tables,
            is_home_performance() & matches_values(dat=day),
            _count_rooms(tables),
            show,
            company,
        )
        .groupBy(*_LABELS, "dat", "com_fees_per_rep", "prod_costs")
        .agg(_sold_out_income(price))
    )
    return _with_balance(projected_income, staging_costs(), [*_LABELS, "dat", "income"])


def sold_out_touring(
    tables: Tables,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute a producer's balance for a touring performance. Ticket revenue goes to the host."""
    performances = _select_performances(
        tables,
        ~is_home_performance() & matches_values(dat=day),
        _count_rooms(tables),
        show,
        company,
    )
    distinct_performances = performances.select(*_LABELS, "dat", *AMOUNTS).distinct()
    return _with_balance(distinct_performances, producer_net(), [*_LABELS, "dat"])


def sold_out_host(
    tables: Tables,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
    price: Decimal = FULL_FARE,
) -> DataFrame:
    """Compute a host's balance for a visit by the producer ``company``, assuming every seat sells at ``price``."""
    projected_income = (
        _select_performances(
            tables,
            ~is_home_performance() & matches_values(dat=day),
            _count_rooms(tables, "hall_label"),
            show,
            company,
        )
        .groupBy(*_LABELS, "dat", "hall_label", "global_price")
        .agg(_sold_out_income(price))
    )
    return _with_balance(
        projected_income,
        -F.col("global_price"),
        [*_LABELS, "dat", "hall_label", "income"],
    )


def actual_home(
    tables: Tables, day: date, show: str | None = None, company: str | None = None
) -> DataFrame:
    """Compute each home show's balance from its hall's revenue on ``day`` and its highest-cost performances."""
    halls = _sum_takings_by_hall(tables, day).join(_count_rooms(tables), _HALL)
    income_by_cost = (
        _select_performances(tables, is_home_performance(), halls, show, company)
        .groupBy(*_LABELS, "com_fees_per_rep", "prod_costs")
        .agg(_actual_income())
    )
    highest_cost = top_per_group(
        income_by_cost, _LABELS, [staging_costs().asc_nulls_last(), "income"], 1
    )
    return _with_balance(
        highest_cost.withColumn("dat", F.lit(day)),
        staging_costs(),
        [*_LABELS, "dat", "income"],
    )


def actual_touring(
    tables: Tables, day: date, show: str | None = None, company: str | None = None
) -> DataFrame:
    """Compute each touring show's lowest producer balance across the halls with seats recorded for ``day``."""
    halls = _sum_takings_by_hall(tables, day).join(_count_rooms(tables), _HALL)
    lowest_net = (
        _select_performances(tables, ~is_home_performance(), halls, show, company)
        .groupBy(*_LABELS)
        .agg(F.min(producer_net()).alias("net"))
    )
    return _with_balance(
        lowest_net.withColumn("dat", F.lit(day)), F.col("net"), [*_LABELS, "dat"]
    )


def actual_host(
    tables: Tables, day: date, show: str | None = None, company: str | None = None
) -> DataFrame:
    """Compute the balance of each touring show's highest-paying host, using the host's revenue on ``day``."""
    label_order = F.asc_nulls_last("hall_label")
    # Price ties are broken by hall label, so only each hall's first label can appear in the result.
    room_counts = top_per_group(
        _count_rooms(tables, "hall_label"), [_HALL], [label_order], 1
    )
    halls = _sum_takings_by_hall(tables, day).join(room_counts, _HALL)
    income_by_price = (
        _select_performances(tables, ~is_home_performance(), halls, show, company)
        .groupBy(*_LABELS, "hall_label", "global_price")
        .agg(_actual_income())
    )
    highest_priced = top_per_group(
        income_by_price, _LABELS, [F.desc_nulls_last("global_price"), label_order], 1
    )
    return _with_balance(
        highest_priced.withColumn("dat", F.lit(day)),
        -F.col("global_price"),
        [*_LABELS, "dat", "hall_label", "income"],
    )


def _select_performances(
    tables: Tables,
    condition: Column,
    halls: DataFrame,
    show: str | None,
    company: str | None,
) -> DataFrame:
    """Return the performances in ``halls`` that match ``condition``. Labels can be long, so they are joined last."""
    performances = join_aggregate(
        tables.representation.where(condition), halls, [_HALL]
    )
    return performances.join(
        get_show_company_labels(tables, show, company), list(SHOW_KEY)
    )


def _count_rooms(tables: Tables, *columns: str) -> DataFrame:
    return (
        get_room_labels(tables)
        .groupBy(_HALL, *columns)
        .agg(F.count("*").alias("rooms"))
    )


def _sum_takings_by_hall(tables: Tables, day: date) -> DataFrame:
    return (
        tables.ticket_show.where(F.col("dat") == day)
        .groupBy(_HALL)
        .agg(F.sum("price_ticket").alias("takings"))
    )


def _sold_out_income(price: Decimal) -> Column:
    return (
        (F.sum(F.col("rooms") * F.col("hall_capacity")) * F.lit(price))
        .cast(TOTAL)
        .alias("income")
    )


def _actual_income() -> Column:
    return F.sum(F.col("rooms") * F.col("takings")).cast(TOTAL).alias("income")


def _with_balance(df: DataFrame, costs: Column, columns: list[str]) -> DataFrame:
    """Select ``columns`` followed by costs, balance and profitable. A null balance counts as profitable."""
    balance = F.col("income") + costs if "income" in columns else costs
    return df.select(
        *columns,
        costs.cast(TOTAL).alias("costs"),
        balance.cast(TOTAL).alias("balance"),
        F.coalesce(balance >= 0, F.lit(True)).alias("profitable"),
    )
