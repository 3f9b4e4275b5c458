"""Incremental updates to the companies' stored budgets.

The first functions here compute the entries that are due, and ``post_entries`` posts them. Every budget
change has a matching posting in the journal. Each posting records its origin (a performance, a donor's
instalment or a month), which is used to deduplicate it against the journal.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.functions.amounts import coalesce_zero, total
from stagebook.functions.conditions import first_matching_label
from stagebook.functions.dates import in_period
from stagebook.functions.text import format_key
from stagebook.operators.joins import build_range_filter, with_match_flag, union_all
from stagebook.sources.books import Books
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    DONATION,
    ID,
    PERFORMANCE_KEY,
    THEATER_COMPANY,
    TICKET_SHOW,
    TOTAL,
    Table,
)

JOURNAL = Table(
    "journal",
    {
        "id_theater": ID,
        "dat": "date",
        "kind": "string",
        "amount": TOTAL,
        "origin": "string",
        "seats": "bigint",
    },
    key=("id_theater", "kind", "origin"),
)
ACCEPTED_GIFTS = DONATION.extended("accepted_gifts", dat="date")
REJECTED_GIFTS = ACCEPTED_GIFTS.extended("refused_gifts", reason="string")

LATE_BOX_OFFICE = "late_box_office"
_CLOSE_WATERMARK_KEY = "months_closed_before"


def build_performance_entries(performances: DataFrame, *keep: str) -> DataFrame:
    """Build the producer and host entries for each performance, retaining the ``keep`` columns."""
    return postings.performance_entries(performances, *keep).withColumn(
        "origin", format_key(PERFORMANCE_KEY)
    )


def ingest_gifts(books: Books) -> DataFrame:
    """Quarantine the gifts that can't be credited, and return an entry for each accepted gift.

    A gift is credited once, regardless of its duration. A missing date defaults to the company's opening date.
    """
    tables = books.tables
    recipients = postings.restore_opening_state(tables.theater_company).select(
        "id_theater", "budget_month", F.lit(True).alias("company_known")
    )
    gifts = with_match_flag(
        tables.donation, tables.donators.select("id_donator"), "donor_known"
    )
    rejection_reason = first_matching_label(
        {
            "unknown_donor": ~F.col("donor_known"),
            "unknown_company": F.isnull("company_known"),
            "missing_amount": F.isnull("price_donation"),
        }
    )
    validated = gifts.join(recipients, "id_theater", "left")
    validated = validated.withColumns(
        {"reason": rejection_reason, "dat": F.coalesce("given_on", "budget_month")}
    )
    books.clear(ACCEPTED_GIFTS, REJECTED_GIFTS)
    accepted = books.append_split(
        validated, F.isnull("reason"), ACCEPTED_GIFTS, REJECTED_GIFTS
    )
    return accepted.withColumns(
        {
            "kind": F.lit(postings.DONATION),
            "amount": F.col("price_donation"),
            "origin": format_key(["id_donator"]),
        }
    )


def instalments_due(gifts: DataFrame, run_date: date) -> DataFrame:
    """Return an entry for each monthly instalment of the accepted gifts due on or before ``run_date``.

    The first instalment shares its origin with the gift's one-off credit, so the two are never both posted.
    Gifts with a null date have no instalments.
    """
    months_elapsed = (
        (run_date.year - F.year("dat")) * 12 + run_date.month - F.month("dat")
    )
    month_offset = F.explode(
        F.sequence(F.lit(0), F.least(_instalment_count() - 1, months_elapsed))
    )
    entries = gifts.where(F.col("dat") <= run_date).withColumn("later", month_offset)
    return entries.select(
        "id_theater",
        F.add_months("dat", "later").alias("dat"),
        F.lit(postings.DONATION).alias("kind"),
        F.col("price_donation").alias("amount"),
        F.concat_ws(
            "|", "id_donator", F.when(F.col("later") > 0, F.col("later") + 1)
        ).alias("origin"),
    ).where(F.col("dat") <= run_date)


def instalment_accounts(books: Books) -> DataFrame:
    """Return the count and sum of credited instalments and the outstanding amount for each company."""
    is_instalment = (F.col("kind") == postings.DONATION) & F.isnotnull("dat")
    aggregations = {
        "instalments": F.count_if(is_instalment),
        "credited": total(F.when(is_instalment, F.col("amount"))),
    }
    gifts = books.read(ACCEPTED_GIFTS).where(F.isnotnull("dat"))
    pledges = gifts.groupBy("id_theater").agg(
        F.sum(F.col("price_donation") * _instalment_count()).alias("pledged")
    )
    outstanding = (
        (coalesce_zero("pledged") - F.col("credited")).cast(TOTAL).alias("outstanding")
    )
    accounts = with_posting_aggregates(books, aggregations).join(
        pledges, "id_theater", "left"
    )
    return accounts.select(
        "id_theater", *aggregations, outstanding, "budget", "budget_month"
    )


def get_close_watermark(books: Books) -> date | None:
    """Return the first day of the earliest open month, or ``None`` before the first close."""
    watermark = books.notes.get(_CLOSE_WATERMARK_KEY)
    return date.fromisoformat(watermark) if watermark else None


def advance_close_watermark(books: Books, cutoff: date) -> None:
    """Mark the months before ``cutoff`` as closed. The watermark never moves backwards."""
    books.notes[_CLOSE_WATERMARK_KEY] = max(
        cutoff, get_close_watermark(books) or cutoff
    ).isoformat()


def close_months(books: Books, run_date: date) -> DataFrame:
    """Close the open months that have ended by ``run_date``, and return the hosts' box-office credits.

    Only the seats of those months are read. The credits must be posted before the next commit.
    """
    watermark = get_close_watermark(books)
    cutoff = run_date.replace(day=1)
    seats = books.read(TICKET_SHOW).where(
        in_period(watermark, None) & (F.col("dat") < cutoff)
    )
    advance_close_watermark(books, cutoff)
    return postings.box_office_entries(seats).withColumn("origin", month_credited())


def late_seat_credits(books: Books) -> DataFrame:
    """Return an adjustment entry wherever a closed month's seats don't reconcile with what was credited."""
    expected = postings.seat_entries(
        books.read(TICKET_SHOW).where(~in_period(get_close_watermark(books), None))
    )
    negated_credits = _read_box_office_postings(books).select(
        "id_theater", "dat", "kind", -F.col("amount"), -F.col("seats")
    )
    adjustments = (
        expected.withColumn("seats", F.lit(1))
        .union(negated_credits)
        .groupBy("id_theater", "dat")
        .agg(
            total("amount").alias("amount"),
            F.sum("seats").alias("seats"),
            count_postings(LATE_BOX_OFFICE).alias("earlier"),
        )
        .where((F.col("amount") != 0) | (F.col("seats") != 0))
    )
    origin = F.concat_ws("|", month_credited(), F.col("earlier") + 1)
    return adjustments.withColumns({"kind": F.lit(LATE_BOX_OFFICE), "origin": origin})


def late_seat_accounts(books: Books) -> DataFrame:
    """Return the closing credit, late adjustments and current budget per company and month with late-arriving seats."""
    by_month = _read_box_office_postings(books).groupBy(
        "id_theater", F.add_months("dat", -1).alias("month")
    )
    credits = by_month.agg(
        sum_postings(postings.BOX_OFFICE).alias("closed_amount"),
        F.sum(F.when(F.col("kind") == LATE_BOX_OFFICE, F.col("seats"))).alias(
            "late_seats"
        ),
        sum_postings(LATE_BOX_OFFICE).alias("late_amount"),
    )
    balances = books.read(THEATER_COMPANY).select("id_theater", "budget")
    return credits.where(F.isnotnull("late_seats")).join(balances, "id_theater")


def _read_box_office_postings(books: Books) -> DataFrame:
    return books.read(JOURNAL).where(
        F.col("kind").isin(postings.BOX_OFFICE, LATE_BOX_OFFICE)
    )


def post_entries(books: Books, *entry_dfs: DataFrame) -> None:
    """Append the entries that pass ``filter_new_postings`` to the journal and apply them to company budgets."""
    posted = books.append(
        JOURNAL, filter_new_postings(books, union_all(map(as_journal, entry_dfs)))
    )
    companies = postings.apply_changes(
        books.read(THEATER_COMPANY), postings.sum_per_theater(posted)
    )
    books.replace(THEATER_COMPANY, companies)


def as_journal(entries: DataFrame, *keep: str) -> DataFrame:
    """Select the journal columns plus the ``keep`` columns. ``seats`` is null except for box-office entries."""
    with_seats = (
        entries
        if "seats" in entries.columns
        else entries.withColumn("seats", F.lit(None).cast("bigint"))
    )
    return with_seats.select(*JOURNAL.columns, *keep)


def filter_new_postings(books: Books, entries: DataFrame) -> DataFrame:
    """Return the unposted entries of known companies. The journal scan is pruned to their kinds and dates."""
    entries = postings.filter_by_companies(entries, books.read(THEATER_COMPANY))
    if not books.holds(JOURNAL):
        return entries
    entries = materialize(entries)
    range_filter = build_range_filter(entries, "kind") & (
        build_range_filter(entries, "dat") | F.isnull("dat")
    )
    return entries.join(
        books.read(JOURNAL).where(range_filter), list(JOURNAL.key), "left_anti"
    )


def with_posting_aggregates(
    books: Books, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Return the stored companies with aggregates over their postings, defaulting to 0 where there are none."""
    aggregated = (
        books.read(JOURNAL)
        .groupBy("id_theater")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    joined = books.read(THEATER_COMPANY).join(aggregated, "id_theater", "left")
    return joined.withColumns({name: coalesce_zero(name) for name in aggregations})


def count_postings(*kinds: str) -> Column:
    """Count a group's postings of the given kinds."""
    return F.count_if(F.col("kind").isin(*kinds))


def sum_postings(*kinds: str) -> Column:
    """Sum the amounts of a group's postings of the given kinds."""
    return total(F.when(F.col("kind").isin(*kinds), F.col("amount")))


def month_credited() -> Column:
    """Return the month whose revenue a box-office entry credits, formatted as yyyy-MM."""
    return F.date_format(F.add_months("dat", -1), "yyyy-MM")


def _instalment_count() -> Column:
    return F.greatest("duration_donation", F.lit(1))
