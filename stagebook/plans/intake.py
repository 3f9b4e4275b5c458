"""Ingestion of booking requests and ticket sales.

Every validated row is stored with its verdict in either the accepted or the rejected log. A seq found in
either log is never reprocessed, which makes redeliveries and reruns idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.operators.joins import semi_join_history, union_all
from stagebook.plans.known_dates import find_new_dates
from stagebook.plans.seating import STEP, compute_seating
from stagebook.rules import bookings, sales
from stagebook.rules.verdicts import VERDICT_COLUMNS, is_accepted
from stagebook.sources.books import Books
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import (
    BOOKING_FEED,
    DATES,
    REPRESENTATION,
    TICKET_FEED,
    Table,
)

ACCEPTED_BOOKINGS = BOOKING_FEED.extended("accepted_bookings", **VERDICT_COLUMNS)
REJECTED_BOOKINGS = ACCEPTED_BOOKINGS.extended("rejected_bookings")
ACCEPTED_SALES = TICKET_FEED.extended(
    "accepted_sales", **VERDICT_COLUMNS, paid_on="date"
)
REJECTED_SALES = ACCEPTED_SALES.extended("rejected_sales")


def filter_unprocessed(books: Books, feed: DataFrame, *log_tables: Table) -> DataFrame:
    """Return the feed rows whose seq is not in any of the log tables."""
    processed_seqs = [
        books.read(table).select("seq") for table in log_tables if books.holds(table)
    ]
    if not processed_seqs:
        return feed
    return materialize(
        feed.join(
            semi_join_history(feed, union_all(processed_seqs), ["seq"]),
            "seq",
            "left_anti",
        )
    )


def admit_bookings(books: Books, requests: DataFrame) -> DataFrame:
    """Validate new requests, append the accepted ones to the schedule, and return those performances."""
    copied = books.copy_in(REPRESENTATION)
    validated = bookings.judge_requests(
        books.tables,
        filter_unprocessed(books, requests, ACCEPTED_BOOKINGS, REJECTED_BOOKINGS),
    )
    accepted = books.append_split(
        validated, is_accepted(), ACCEPTED_BOOKINGS, REJECTED_BOOKINGS
    )
    performances = bookings.performances_of(accepted)
    books.append_all(
        {
            REPRESENTATION: performances,
            DATES: find_new_dates(books, performances, *copied.values()),
        }
    )
    return performances


def booking_verdicts(books: Books) -> DataFrame:
    """Return seq, verdict and error_code for every request validated so far."""
    return union_all(map(books.read, (ACCEPTED_BOOKINGS, REJECTED_BOOKINGS))).select(
        "seq", "verdict", "error_code"
    )


def amend_performance_costs(books: Books, requests: DataFrame) -> DataFrame:
    """Merge the cost corrections in ``requests`` into the schedule, and return the updated schedule.

    Amounts already posted to a budget for a performance are not adjusted.
    """
    schedule = books.replace(
        REPRESENTATION, bookings.amend_costs(books.read(REPRESENTATION), requests)
    )
    books.append(DATES, find_new_dates(books, schedule))
    return schedule


def record_sales(
    books: Books, feed: DataFrame, *copies: Table
) -> tuple[DataFrame, DataFrame]:
    """Validate new sales, store a ticket, a payment and a seat for each accepted one, and update prices.

    The tables in ``copies`` are first copied from the source; the others only add rows on top of it. Returns
    the accepted sales and the priced seats of all affected performances; see ``compute_seating``.
    """
    copied = books.copy_in(*copies)
    validated = sales.judge_sales(
        books.tables, filter_unprocessed(books, feed, ACCEPTED_SALES, REJECTED_SALES)
    )
    accepted = books.append_split(
        validated, is_accepted(), ACCEPTED_SALES, REJECTED_SALES
    )
    inserts, seats = compute_seating(books, accepted.withColumn(STEP, F.lit(0)))
    books.append_all(
        inserts
        | {
            DATES: find_new_dates(
                books, accepted, sales.to_payment_rows(accepted), *copied.values()
            )
        }
    )
    return accepted, seats


def sale_verdicts(books: Books) -> DataFrame:
    """Return seq, verdict, error_code and paid_on for every sale validated so far."""
    validated = union_all(map(books.read, (ACCEPTED_SALES, REJECTED_SALES)))
    return validated.select("seq", "verdict", "error_code", "paid_on")
