"""Top-k show rankings for a period, by four metrics. Ties are broken by ascending id or label."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.dates import in_period
from stagebook.operators.labels import get_show_company_labels, get_show_labels
from stagebook.operators.ordering import top_k
from stagebook.sources.schemas import SHOW_KEY
from stagebook.sources.tables import Tables


def top_shows_by_performances(
    tables: Tables, start: date | None, end: date | None, k: int
) -> DataFrame:
    """Return the top ``k`` titles by performance count. Shows that share a title are aggregated together."""
    return _top_titles(tables, in_period(start, end), "performances", F.count("*"), k)


def top_shows_by_capacity(
    tables: Tables, start: date | None, end: date | None, k: int
) -> DataFrame:
    """Return the top ``k`` titles by seats offered. Shows that share a title are aggregated together."""
    return _top_titles(
        tables, in_period(start, end), "seats_offered", F.sum("hall_capacity"), k
    )


def _top_titles(
    tables: Tables, period_filter: Column, metric_name: str, metric: Column, k: int
) -> DataFrame:
    per_title = (
        _aggregate_by_show(
            tables.representation.where(period_filter), metric.alias(metric_name)
        )
        .join(get_show_labels(tables), list(SHOW_KEY))
        .groupBy("show_label")
        .agg(F.sum(metric_name).alias(metric_name))
    )
    return top_k(per_title, [F.desc(metric_name), F.asc_nulls_last("show_label")], k)


def top_shows_by_ticket_pairs(
    tables: Tables, start: date | None, end: date | None, k: int
) -> DataFrame:
    """Return the top ``k`` shows by performance count in the period multiplied by all-time seats sold.

    This established metric favours long runs; ``top_shows_by_seats_sold`` counts each seat once.
    """
    group_columns = ["id_show", "show_label", "company_label"]
    pair_counts = (
        _aggregate_by_show(
            tables.representation.where(in_period(start, end)),
            F.count("*").alias("performances"),
        )
        .join(
            _aggregate_by_show(tables.ticket_show, F.count("*").alias("seats")),
            list(SHOW_KEY),
        )
        .join(get_show_company_labels(tables), list(SHOW_KEY))
        .groupBy(*group_columns)
        .agg(F.sum(F.col("performances") * F.col("seats")).alias("ticket_pairs"))
    )
    return top_k(
        pair_counts, [F.desc("ticket_pairs"), *map(F.asc_nulls_last, group_columns)], k
    )


def top_shows_by_seats_sold(
    tables: Tables, start: date | None, end: date | None, k: int
) -> DataFrame:
    """Return the top ``k`` shows by seats sold for performances in the period."""
    seat_counts = (
        _aggregate_by_show(
            tables.ticket_show.where(in_period(start, end)),
            F.count("*").alias("seats_sold"),
        )
        .join(get_show_company_labels(tables), list(SHOW_KEY))
        .select(
            "id_show",
            F.col("id_theater_company").alias("id_theater"),
            "show_label",
            "company_label",
            "seats_sold",
        )
    )
    return top_k(seat_counts, [F.desc("seats_sold"), "id_show", "id_theater"], k)


def _aggregate_by_show(df: DataFrame, metric: Column) -> DataFrame:
    return df.groupBy(*SHOW_KEY).agg(metric)
