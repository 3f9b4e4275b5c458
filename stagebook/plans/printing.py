"""Render the twenty standard reports as text, one line per row."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.functions.text import render_template
from stagebook.operators.joins import union_all
from stagebook.reports import queries as reports
from stagebook.reports.ticketing import tickets_by_price_and_by_tariff
from stagebook.session import run_concurrently
from stagebook.sources.books import open_tables
from stagebook.sources.text_files import publish_lines

_PERFORMANCE_TEMPLATE = "{show_label} by {company_label} on {dat:dd-MM-yyyy}"
_BALANCE_TEMPLATE = "costs {costs}, balance {balance}, profitable: {profitable}"
_HOME_TEMPLATE = (
    _PERFORMANCE_TEMPLATE + " at home: income {income}, " + _BALANCE_TEMPLATE
)
_TOURING_TEMPLATE = _PERFORMANCE_TEMPLATE + " on tour: " + _BALANCE_TEMPLATE
_HOST_TEMPLATE = (
    _PERFORMANCE_TEMPLATE
    + " for its host {hall_label}: income {income}, "
    + _BALANCE_TEMPLATE
)
_UNSOLD_TEMPLATE = "Theatre {id_theater}, {company_label}, first sold no ticket on {first_unsold_date:dd-MM-yyyy}"

# Row template for each report. Consumers of the tour report expect its French wording.
REPORT_TEMPLATES = {
    reports.tour_cities: (
        "La ville où joue la compagnie {company_label} à la date {dat:dd-MM-yyyy} est : {city} . "
        "Le spectacle joué est : {show_label}"
    ),
    reports.ticket_prices_on: "Ticket at {price_ticket}",
    reports.tickets_by_price: _PERFORMANCE_TEMPLATE
    + ": {n_tickets} sold at {price_ticket}",
    reports.tickets_by_tariff: _PERFORMANCE_TEMPLATE
    + ": {n_tickets} sold as {label_ticket}",
    reports.hall_load_factor: "Hall {id_theater_hall}, {hall_label}: average load {average_load_factor}",
    reports.first_unsold_date: _UNSOLD_TEMPLATE,
    reports.first_unsold_date_low_budget: _UNSOLD_TEMPLATE
    + ", with a budget below the expected revenue",
    reports.tickets_sold_if_funded: "Theatre {id_theater}, {company_label}: {n_tickets} sold for {dat:dd-MM-yyyy}",
    reports.sold_out_home: "If sold out, " + _HOME_TEMPLATE,
    reports.sold_out_touring: "If sold out, " + _TOURING_TEMPLATE,
    reports.sold_out_host: "If sold out, " + _HOST_TEMPLATE,
    reports.actual_home: "As sold, " + _HOME_TEMPLATE,
    reports.actual_touring: "As sold, " + _TOURING_TEMPLATE,
    reports.actual_host: "As sold, " + _HOST_TEMPLATE,
    reports.companies_never_home: "Company {id_theater}, {company_label}, never plays at home",
    reports.companies_debut_home: "Debut at home on {dat:dd-MM-yyyy}: {company_label}",
    reports.companies_debut_away: "Debut away on {dat:dd-MM-yyyy}: {company_label}",
    reports.top_shows_by_performances: "{place}. {show_label}: {performances} performances",
    reports.top_shows_by_capacity: "{place}. {show_label}: {seats_offered} seats on offer",
    reports.top_shows_by_ticket_pairs: "{place}. Show {id_show}, {show_label} by {company_label}: {ticket_pairs}",
}
STANDARD_REPORTS = {report.__name__: report for report in REPORT_TEMPLATES}

# These two reports share the most expensive join of the run, so they are computed together.
_DISTRIBUTION_REPORTS = ("tickets_by_price", "tickets_by_tariff")


def print_report(name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Write a standard report to ``<output_dir>/<name>`` and return the lines read back from the output."""
    return publish_lines(
        df.select(render_template(REPORT_TEMPLATES[STANDARD_REPORTS[name]])),
        f"{output_dir}/{name}",
    )


def print_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    names: Sequence[str],
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run and publish standard reports concurrently, and return line counts read back from the output.

    Each report receives the ``parameters`` that its signature accepts and uses its defaults for the rest.
    """
    if unknown := sorted(set(names) - set(STANDARD_REPORTS)):
        raise ValueError(f"no standard report is named {', '.join(unknown)}")

    def run(name: str) -> DataFrame:
        report = STANDARD_REPORTS[name]
        accepted_params = inspect.signature(report).parameters
        return report(
            spark,
            data_dir,
            **{
                key: value
                for key, value in parameters.items()
                if key in accepted_params
            },
        )

    def publish(result: tuple[str, DataFrame]) -> DataFrame:
        name, df = result
        return print_report(name, df, output_dir).select(
            F.lit(name).alias("report"), F.count("*").alias("n_lines")
        )

    def run_and_publish(group: tuple[str, ...]) -> DataFrame:
        shares_join = group == _DISTRIBUTION_REPORTS
        results = (
            tickets_by_price_and_by_tariff(open_tables(spark, data_dir))
            if shares_join
            else map(run, group)
        )
        return union_all(run_concurrently(spark, publish, zip(group, results)))

    shared_join_group = (
        _DISTRIBUTION_REPORTS if set(_DISTRIBUTION_REPORTS) <= set(names) else ()
    )
    groups = dict.fromkeys(
        shared_join_group if name in shared_join_group else (name,) for name in names
    )
    return union_all(run_concurrently(spark, run_and_publish, groups))
