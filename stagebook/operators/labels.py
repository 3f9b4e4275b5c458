"""Hall, show and company lookups, with columns renamed to match the performance and seat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stagebook.functions.conditions import matches_values
from stagebook.sources.tables import Tables


def get_room_labels(tables: Tables) -> DataFrame:
    """Return id_theater_hall, hall_capacity, hall_label and city per room. A hall ID may have several rooms."""
    return tables.theater_hall.withColumnsRenamed(
        {
            "id_theater": "id_theater_hall",
            "label_theater": "hall_label",
            "city_hall": "city",
        }
    )


def get_company_labels(tables: Tables, company: str | None = None) -> DataFrame:
    """Return companies with their company_label, optionally filtered to the label ``company``."""
    companies = tables.theater_company.withColumnRenamed(
        "label_theater", "company_label"
    )
    return companies.where(matches_values(company_label=company))


def rename_producer_id(df: DataFrame) -> DataFrame:
    """Shows, tickets or payments with their producer called id_theater_company, as in seats."""
    return df.withColumnRenamed("id_theater", "id_theater_company")


def get_show_labels(tables: Tables) -> DataFrame:
    """id_show, id_theater_company and show_label."""
    return rename_producer_id(tables.shows).withColumnRenamed(
        "label_show", "show_label"
    )


def get_show_company_labels(
    tables: Tables, show: str | None = None, company: str | None = None
) -> DataFrame:
    """Inner join shows to their companies, optionally filtering on show_label and company_label."""
    producers = rename_producer_id(get_company_labels(tables, company)).select(
        "id_theater_company", "company_label"
    )
    return (
        get_show_labels(tables)
        .where(matches_values(show_label=show))
        .join(producers, "id_theater_company")
    )
