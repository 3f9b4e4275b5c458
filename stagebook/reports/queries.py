"""Query entry points that run each report against a data directory.

Dates, amounts and row limits default to those of the standard report run. ``show``, ``company``
and ``theater`` filter by label; when they are omitted, a report covers the whole network.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stagebook.functions.fares import FULL_FARE
from stagebook.reports import (
    audience,
    balances,
    lead_times,
    network,
    occupancy,
    popularity,
    profitability,
    ticketing,
    touring,
)
from stagebook.sources.books import open_tables
from stagebook.standard import (
    RANKING_END,
    EXPECTED_REVENUE,
    HOME_DAY,
    PERIOD_START,
    PRICE_DAY,
    TOUR_END,
    VISIT_DAY,
)


def tour_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = TOUR_END,
    company: str | None = None,
) -> DataFrame:
    """List the cities in which each company performs during a period, with date and show."""
    return touring.tour_cities(open_tables(spark, data_dir), start, end, company)


def tour_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stops in each show's itinerary."""
    return touring.tour_stops(open_tables(spark, data_dir).representation)


def companies_never_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that have only away performances."""
    return touring.companies_never_home(open_tables(spark, data_dir))


def companies_debut_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that made their debut in their own hall."""
    return touring.companies_debut_home(open_tables(spark, data_dir))


def companies_debut_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that made their debut in another hall."""
    return touring.companies_debut_away(open_tables(spark, data_dir))


def premiere_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each company by whether its shows premiere at home, away or both."""
    return touring.premiere_pattern(open_tables(spark, data_dir))


def ticket_prices_on(
    spark: SparkSession, data_dir: str, *, day: date = PRICE_DAY
) -> DataFrame:
    """List the price of every seat sold for a given date, highest first."""
    return ticketing.ticket_prices_on(open_tables(spark, data_dir).ticket_show, day)


def tickets_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by show, date and price."""
    return ticketing.tickets_by_price(open_tables(spark, data_dir))


def tickets_by_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by show, date and tariff."""
    return ticketing.tickets_by_tariff(open_tables(spark, data_dir))


def tickets_sold_if_funded(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_revenue: Decimal = EXPECTED_REVENUE,
    theater: str | None = None,
) -> DataFrame:
    """Count tickets per day for theatres whose budget is at least the expected revenue."""
    return ticketing.tickets_sold_if_funded(
        open_tables(spark, data_dir), expected_revenue, theater
    )


def box_office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up seats sold and revenue at the network, city, hall and hall-year levels."""
    return ticketing.box_office_rollup(open_tables(spark, data_dir))


def hall_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hall's mean load factor over performances with sales."""
    return occupancy.hall_load_factor(open_tables(spark, data_dir))


def hall_load_factor_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hall's mean load factor over all scheduled performances."""
    return occupancy.hall_load_factor_all(open_tables(spark, data_dir))


def first_unsold_date(
    spark: SparkSession, data_dir: str, *, theater: str | None = None
) -> DataFrame:
    """Find each theatre's first performance date with no seats sold."""
    return occupancy.first_unsold_date(open_tables(spark, data_dir), theater)


def first_unsold_date_low_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    expected_revenue: Decimal = EXPECTED_REVENUE,
    theater: str | None = None,
) -> DataFrame:
    """Find the first unsold date for theatres whose budget is below the expected revenue."""
    return occupancy.first_unsold_date(
        open_tables(spark, data_dir), theater, budget_below=expected_revenue
    )


def seat_inventory_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find performances that are oversold, unsold, or sold without being scheduled."""
    return occupancy.seat_inventory_exceptions(open_tables(spark, data_dir))


def sold_out_home(
    spark: SparkSession,
    data_dir: str,
    *,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
    price: Decimal = FULL_FARE,
) -> DataFrame:
    """Report whether a home performance would be profitable if it sold out."""
    return balances.sold_out_home(
        open_tables(spark, data_dir), show, company, day, price
    )


def sold_out_touring(
    spark: SparkSession,
    data_dir: str,
    *,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Report whether an away performance is profitable for its producer."""
    return balances.sold_out_touring(open_tables(spark, data_dir), show, company, day)


def sold_out_host(
    spark: SparkSession,
    data_dir: str,
    *,
    show: str | None = None,
    company: str | None = None,
    day: date | None = None,
    price: Decimal = FULL_FARE,
) -> DataFrame:
    """Report whether a visiting show would be profitable for its host if it sold out."""
    return balances.sold_out_host(
        open_tables(spark, data_dir), show, company, day, price
    )


def actual_home(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = HOME_DAY,
    show: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Compare each home show's costs with its hall's revenue for a given date."""
    return balances.actual_home(open_tables(spark, data_dir), day, show, company)


def actual_touring(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = VISIT_DAY,
    show: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Return each touring show's minimum balance across halls with sales for a given date."""
    return balances.actual_touring(open_tables(spark, data_dir), day, show, company)


def actual_host(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = VISIT_DAY,
    show: str | None = None,
    company: str | None = None,
) -> DataFrame:
    """Compare the highest price paid for each touring show with that host's revenue for a given date."""
    return balances.actual_host(open_tables(spark, data_dir), day, show, company)


def performance_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each performance's income, costs and balance for its producer and its host."""
    return profitability.performance_pnl(open_tables(spark, data_dir))


def break_even_prices(
    spark: SparkSession, data_dir: str, *, price: Decimal = FULL_FARE
) -> DataFrame:
    """Compute the ticket price and seat count at which each performance breaks even for its hall."""
    return profitability.break_even_prices(
        open_tables(spark, data_dir).representation, price
    )


def show_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's shows by producer profit."""
    return profitability.show_profitability(open_tables(spark, data_dir))


def theater_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly net settlement for away performances between each pair of theatres."""
    return profitability.theater_settlement(open_tables(spark, data_dir).representation)


def top_shows_by_performances(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = RANKING_END,
    k: int = 3,
) -> DataFrame:
    """Find the titles performed most often in a period."""
    return popularity.top_shows_by_performances(
        open_tables(spark, data_dir), start, end, k
    )


def top_shows_by_capacity(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = RANKING_END,
    k: int = 5,
) -> DataFrame:
    """Find the titles with the most seats offered in a period."""
    return popularity.top_shows_by_capacity(open_tables(spark, data_dir), start, end, k)


def top_shows_by_ticket_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = RANKING_END,
    k: int = 5,
) -> DataFrame:
    """Find the top shows by performance count in a period multiplied by all-time seats sold."""
    return popularity.top_shows_by_ticket_pairs(
        open_tables(spark, data_dir), start, end, k
    )


def top_shows_by_seats_sold(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = RANKING_END,
    k: int = 5,
) -> DataFrame:
    """Find the shows that sold the most seats in a period."""
    return popularity.top_shows_by_seats_sold(
        open_tables(spark, data_dir), start, end, k
    )


def advance_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's cumulative sales by lead time."""
    return lead_times.advance_sales_curve(open_tables(spark, data_dir))


def approx_lead_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentile of purchase lead time in days for each company."""
    return lead_times.lead_percentiles(open_tables(spark, data_dir))


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's customer retention, with cohorts by year of first purchase."""
    return audience.audience_retention(open_tables(spark, data_dir))


def approx_company_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per show, per company and for the whole network."""
    return audience.approx_company_audience(open_tables(spark, data_dir).tickets)


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.1,
    min_audience: int = 20,
) -> DataFrame:
    """Find pairs of halls with overlapping audiences."""
    return audience.approx_audience_overlap(
        open_tables(spark, data_dir), threshold, min_audience
    )


def touring_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group theatres into circuits, the connected components of the touring graph."""
    return network.touring_circuits(open_tables(spark, data_dir))


def touring_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each theatre by its PageRank in the host-to-producer invitation graph."""
    return network.touring_influence(open_tables(spark, data_dir).representation)
