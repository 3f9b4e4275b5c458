"""Queries for postings, ledgers and overdraft warnings over a data directory.

All queries are read-only and start from the opening budgets, before any performance, donation or ticket sale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stagebook.accounting import contagion, ledger, postings
from stagebook.functions.fares import FULL_FARE
from stagebook.sources.books import open_tables
from stagebook.standard import EXPECTED_REVENUE


def performance_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every performance to postings for its producer and its host."""
    tables = open_tables(spark, data_dir)
    return postings.performance_postings(tables.representation, tables.theater_company)


def donation_postings(
    spark: SparkSession, data_dir: str, *, recurring: bool = True
) -> DataFrame:
    """Convert donations to postings, one per monthly instalment."""
    tables = open_tables(spark, data_dir)
    return postings.donation_postings(
        tables.donation,
        postings.restore_opening_state(tables.theater_company),
        recurring,
    )


def box_office_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket revenue into one posting per host and month."""
    tables = open_tables(spark, data_dir)
    return postings.box_office_postings(tables.ticket_show, tables.theater_company)


def budget_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    box_office: bool = True,
    recurring_gifts: bool = False,
) -> DataFrame:
    """Build each theatre's daily ledger with its running balance."""
    return ledger.budget_ledger(
        open_tables(spark, data_dir), box_office, recurring_gifts
    )


def first_red_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each theatre would first be overdrawn without ticket revenue."""
    return ledger.first_overdraft_date(open_tables(spark, data_dir))


def permanent_red_date(
    spark: SparkSession, data_dir: str, *, expected_revenue: Decimal = EXPECTED_REVENUE
) -> DataFrame:
    """Find the date from which each theatre would stay overdrawn without ticket revenue."""
    return ledger.permanent_overdraft_date(
        open_tables(spark, data_dir), expected_revenue
    )


def tickets_to_break_even(
    spark: SparkSession, data_dir: str, *, price: Decimal = FULL_FARE
) -> DataFrame:
    """Calculate how many tickets each at-risk theatre must sell, and whether it has the capacity to do so in time."""
    return ledger.tickets_to_break_even(open_tables(spark, data_dir), price)


def theater_yearly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each theatre's yearly statement by income and expense category."""
    return ledger.theater_yearly_statement(open_tables(spark, data_dir))


def default_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies that default when insolvent hosts don't pay for visiting shows."""
    return contagion.default_cascade(open_tables(spark, data_dir))
