"""Convert budget transactions to postings with id_theater, dat, kind and amount columns.

The ``*_entries`` functions are row-wise transformations or simple aggregations over any theatre id. The
``*_postings`` functions keep only the entries of theatres that have a company, and therefore a budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import (
    is_home_performance,
    booked_amounts,
    coalesce_zero,
    producer_net,
    total,
)
from stagebook.functions.dates import first_of_next_month
from stagebook.sources.schemas import PERFORMANCE_KEY, TOTAL

POSTING_COLUMNS = ("id_theater", "dat", "kind", "amount")

OPENING = "opening"
DONATION = "donation"
BOX_OFFICE = "box_office"
HOME, PRODUCER, HOST = PERFORMANCE_KINDS = ("home", "producer", "host")


def performance_entries(performances: DataFrame, *extra_cols: str) -> DataFrame:
    """Create one entry per home performance, and a producer and a host entry per visiting performance.

    The output has the posting columns, the performance key, ``extra_cols`` and visit_price, which is
    the part of the amount transferred between host and producer.
    """
    price = F.col("global_price")

    def build_entry(
        theater_col: str, kind: Column, amount: Column, visit_price: Column
    ) -> Column:
        return F.struct(
            F.col(theater_col).alias("id_theater"),
            kind.alias("kind"),
            amount.cast(TOTAL).alias("amount"),
            visit_price.cast(TOTAL).alias("visit_price"),
        )

    producer_entry = build_entry(
        "id_theater_company",
        F.when(is_home_performance(), HOME).otherwise(PRODUCER),
        producer_net(),
        price,
    )
    host_entry = build_entry(
        "id_theater_hall", F.when(~is_home_performance(), HOST), -price, -price
    )
    return (
        performances.withColumns(booked_amounts())
        .select(
            *PERFORMANCE_KEY, *extra_cols, F.inline(F.array(producer_entry, host_entry))
        )
        .where(F.isnotnull("kind"))
    )


def seat_entries(seats: DataFrame) -> DataFrame:
    """Create one entry per seat, crediting its list price to the host on the first of the following month."""
    return seats.select(
        F.col("id_theater_hall").alias("id_theater"),
        first_of_next_month("dat").alias("dat"),
        F.lit(BOX_OFFICE).alias("kind"),
        F.col("price_ticket").alias("amount"),
    )


def box_office_entries(seats: DataFrame) -> DataFrame:
    """Aggregate ticket revenue and seat counts into one entry per hall and performance month."""
    monthly = seat_entries(seats).groupBy("id_theater", "dat")
    return monthly.agg(
        total("amount").alias("amount"),
        F.count("*").alias("seats"),
        F.lit(BOX_OFFICE).alias("kind"),
    )


def filter_by_companies(entries: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep only the entries of the given companies."""
    return entries.join(companies, "id_theater", "left_semi")


def performance_postings(performances: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the producer's and host's net amounts for each performance, posted on the performance date."""
    return filter_by_companies(performance_entries(performances), companies).select(
        *POSTING_COLUMNS
    )


def box_office_postings(seats: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each host's revenue at list price per performance month, posted on the first of the next month."""
    return filter_by_companies(box_office_entries(seats), companies).select(
        *POSTING_COLUMNS
    )


def donation_postings(
    donations: DataFrame, companies: DataFrame, recurring: bool = False
) -> DataFrame:
    """Convert donations to postings that include id_donator and the instalment number.

    Donations have no date, so they start on the company's budget_month. Each is paid once or, if
    ``recurring``, in full every month of its duration, with a minimum of one instalment.
    """
    months = F.greatest("duration_donation", F.lit(1)) if recurring else F.lit(1)
    return (
        donations.where(F.isnotnull("price_donation"))
        .join(companies.where(F.isnotnull("budget_month")), "id_theater")
        .withColumn("instalment", F.explode(F.sequence(F.lit(1), months)))
        .select(
            "id_donator",
            "id_theater",
            "instalment",
            F.add_months("budget_month", F.col("instalment") - 1).alias("dat"),
            F.lit(DONATION).alias("kind"),
            F.col("price_donation").cast(TOTAL).alias("amount"),
        )
    )


def restore_opening_state(companies: DataFrame) -> DataFrame:
    """Restore each company's budget and budget_month to their values before any job applied postings."""
    if "posted" not in companies.columns:
        return companies
    restored = companies.withColumns(
        {
            "budget": F.col("budget") - coalesce_zero("posted"),
            "budget_month": _opening_date(),
        }
    )
    return restored.drop("posted", "opened_on")


def with_opening_balance(companies: DataFrame) -> DataFrame:
    """Return the opening state of companies with a non-null opening budget and date, as a ledger needs both."""
    return restore_opening_state(companies).where(
        F.isnotnull("budget") & F.isnotnull("budget_month")
    )


def opening_postings(companies: DataFrame) -> DataFrame:
    """Return each company's opening budget as a posting on its budget_month."""
    return with_opening_balance(companies).select(
        "id_theater",
        F.col("budget_month").alias("dat"),
        F.lit(OPENING).alias("kind"),
        F.col("budget").cast(TOTAL).alias("amount"),
    )


def sum_per_theater(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the net change and last_posting per theatre and ``extra_keys``. Supports streaming DataFrames."""
    return postings.groupBy("id_theater", *extra_keys).agg(
        total("amount").alias("change"), F.max("dat").alias("last_posting")
    )


def apply_changes(
    companies: DataFrame, changes: DataFrame, *extra_keys: str
) -> DataFrame:
    """Apply the totals from ``sum_per_theater`` to the companies in the books. Null budgets stay null."""
    updated = companies.join(changes, ["id_theater", *extra_keys], "left").withColumns(
        {
            "budget": F.col("budget") + coalesce_zero("change"),
            "budget_month": F.greatest("budget_month", "last_posting"),
            "posted": coalesce_zero("posted") + coalesce_zero("change"),
            "opened_on": _opening_date(),
        }
    )
    return updated.select(*companies.columns)


def _opening_date() -> Column:
    return F.when(F.isnull("posted"), F.col("budget_month")).otherwise(
        F.col("opened_on")
    )
