"""Touring reports: cities, itineraries, debuts and premieres."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import is_home_performance, total
from stagebook.functions.dates import in_period
from stagebook.operators.joins import keep_found, join_aggregate
from stagebook.operators.labels import (
    get_show_company_labels,
    rename_producer_id,
    get_company_labels,
    get_room_labels,
    get_show_labels,
)
from stagebook.operators.ordering import has_large_group, with_running_columns
from stagebook.sources.schemas import ROOM_KEY, SHOW_KEY
from stagebook.sources.tables import Tables


def tour_cities(
    tables: Tables,
    start: date | None = None,
    end: date | None = None,
    company: str | None = None,
) -> DataFrame:
    """Return the distinct (company label, city, date, show label) rows for performances in a period."""
    cities = get_room_labels(tables).select("id_theater_hall", "city").distinct()
    return (
        tables.representation.where(in_period(start, end))
        .join(get_show_company_labels(tables, company=company), list(SHOW_KEY))
        .join(cities, "id_theater_hall")
        .select("company_label", "city", "dat", "show_label")
        .distinct()
    )


def tour_stops(performances: DataFrame) -> DataFrame:
    """Build each show's itinerary by grouping consecutive performances in the same hall into stops."""
    needs_split = has_large_group(performances, SHOW_KEY)
    order_columns = ["dat", *ROOM_KEY]
    hall = F.col("id_theater_hall")
    flagged = with_running_columns(
        performances,
        SHOW_KEY,
        order_columns,
        split=needs_split,
        previous={"came_from": hall, "left_on": F.col("dat")},
    ).withColumn("arrives", ~hall.eqNullSafe(F.col("came_from")))
    numbered = with_running_columns(
        flagged,
        SHOW_KEY,
        order_columns,
        split=needs_split,
        sums={"stop_no": F.col("arrives").cast("int")},
    )
    return numbered.groupBy(
        *SHOW_KEY, F.col("stop_no").cast("int").alias("stop_no"), hall
    ).agg(
        F.min("dat").alias("first_dat"),
        F.max("dat").alias("last_dat"),
        F.count("*").alias("performances"),
        total(F.when(~is_home_performance(), F.abs("travel_costs_per_rep"))).alias(
            "travel_costs"
        ),
        F.max(F.when(F.col("arrives"), F.datediff("dat", "left_on"))).alias(
            "days_since_previous"
        ),
    )


def companies_never_home(tables: Tables) -> DataFrame:
    """Return companies with away performances but no home ones, ignoring unknown shows and halls."""
    known_show_performances = tables.representation.join(
        get_show_labels(tables), list(SHOW_KEY), "left_semi"
    )
    always_away = (
        keep_found(
            known_show_performances, get_room_labels(tables), ["id_theater_hall"]
        )
        .groupBy(F.col("id_theater_company").alias("id_theater"))
        .agg(F.bool_or(is_home_performance()).alias("plays_at_home"))
        .where(~F.col("plays_at_home"))
    )
    return (
        get_company_labels(tables)
        .join(always_away, "id_theater")
        .select("id_theater", "company_label")
    )


def companies_debut_home(tables: Tables) -> DataFrame:
    """Return the company label and date of each home performance on a company's first performance date."""
    return _find_debuts(tables, is_home_performance())


def companies_debut_away(tables: Tables) -> DataFrame:
    """Return the company label and date of each away performance on a company's first performance date."""
    return _find_debuts(tables, ~is_home_performance())


def _find_debuts(tables: Tables, venue_filter: Column) -> DataFrame:
    debut_dates = tables.representation.groupBy("id_theater_company").agg(
        F.min("dat").alias("dat")
    )
    labelled_dates = debut_dates.join(
        rename_producer_id(get_company_labels(tables)), "id_theater_company"
    )
    debuts = join_aggregate(
        tables.representation.where(venue_filter),
        labelled_dates,
        ["id_theater_company", "dat"],
    )
    return debuts.select("company_label", "dat")


def premiere_pattern(tables: Tables) -> DataFrame:
    """Classify each company's premieres as ``always_home``, ``always_away`` or ``mixed``.

    All performances on a show's first day are premieres, so one show can make a company mixed.
    """

    def has_premiere(venue_filter: Column) -> Column:
        return F.min(F.when(venue_filter, F.col("dat"))).eqNullSafe(F.min("dat"))

    premieres = tables.representation.groupBy(*SHOW_KEY).agg(
        has_premiere(is_home_performance()).alias("opens_home"),
        has_premiere(~is_home_performance()).alias("opens_away"),
    )
    pattern = (
        F.when(~F.bool_or("opens_away"), "always_home")
        .when(~F.bool_or("opens_home"), "always_away")
        .otherwise("mixed")
    )
    return (
        premieres.groupBy(F.col("id_theater_company").alias("id_theater"))
        .agg(F.count("*").alias("n_shows"), pattern.alias("pattern"))
        .join(get_company_labels(tables), "id_theater")
        .select("id_theater", "company_label", "n_shows", "pattern")
    )
