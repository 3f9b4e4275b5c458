"""Replay a year of feed data through every rule, month by month.

Feed rows are processed by event time, with seq as the tiebreaker, so no row can move another into a different
month. Rows from before the year are processed in January, and rows with a null timestamp at the end of December.
Rows from after the year are left unprocessed for the next year's replay.

A month's result depends only on data up to that month. Spark can therefore compute several months in one set of
jobs, tagging each row with its month index, ``step``, and writing one directory per table and month. The months
are then committed in order, each with its validation results, prices and budgets as of month end.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.functions.amounts import total
from stagebook.functions.dates import first_of_next_month, in_period
from stagebook.operators.joins import union_all
from stagebook.operators.seats import with_first_payment
from stagebook.plans import budgets, intake
from stagebook.plans.appending import VALIDATION_SPECS
from stagebook.plans.known_dates import find_new_dates
from stagebook.plans.seating import STEP, compute_seating
from stagebook.rules import bookings, gifts, sales
from stagebook.rules.pricing import find_skewed_performances, price_seats_in_order
from stagebook.rules.verdicts import is_accepted
from stagebook.session import bounded_tasks, run_concurrently
from stagebook.sources.books import Books
from stagebook.sources.folders import materialize, short_lived_scratch
from stagebook.sources.schemas import (
    BOOKING_FEED,
    DATES,
    DONATION,
    DONATION_FEED,
    PAYMENT_DATE,
    REPRESENTATION,
    SEAT_KEY,
    THEATER_COMPANY,
    TICKET_FEED,
    TICKET_SHOW,
    TICKETS,
    Table,
)

logger = logging.getLogger(__name__)

Changes = dict[Table, DataFrame]

_REPLAY_WATERMARK_KEY = "replayed_before"
_TIME_COLUMNS = {
    BOOKING_FEED: "booked_at",
    TICKET_FEED: "sold_at",
    DONATION_FEED: "given_at",
}
_DATED_TABLES = (REPRESENTATION, TICKET_SHOW, PAYMENT_DATE)


def replay_year(books: Books, year: int, months_per_step: int = 12) -> None:
    """Replay to the end of ``year``, committing each month. An interrupted replay resumes after its last commit.

    Each month ingests and posts its bookings, records its sales and reprices the affected performances,
    ingests its gifts, posts the instalments due, closes its box office and credits seats that arrived after their
    own month's close. January also prices the stored seats and posts everything stored or due before it.

    ``months_per_step`` months are computed per batch. This only affects how much work a restart repeats: the books
    after each month are the same for any value.
    """
    if not 1 <= months_per_step <= 12:
        raise ValueError(f"months_per_step must be from 1 to 12, not {months_per_step}")
    months = [date(year, month, 1) for month in range(1, 13)]
    months = [
        month
        for month in months
        if month.isoformat() >= books.notes.get(_REPLAY_WATERMARK_KEY, "")
    ]
    seat_count = books.read(TICKET_SHOW).count() + books.read(TICKET_FEED).count()
    for start in range(0, len(months), months_per_step):
        with short_lived_scratch(books.spark), bounded_tasks(books.spark, seat_count):
            _MonthBatch(books, months[start : start + months_per_step]).play()


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


class _MonthBatch:
    """A batch of consecutive months in one year, identified by their first days.

    The books must be current as of the start of the first month.
    """

    def __init__(self, books: Books, months: Sequence[date]):
        self._books, self._months = books, months
        self._start = months[0]
        self._end = _next_month(months[-1])
        self._opens_year = months[0].month == 1

    def play(self) -> None:
        books = self._books
        if self._opens_year:
            self._copy_and_price_stored_tables()
        booking_changes, sale_changes, gift_changes = run_concurrently(
            books.spark, operator.call, [self._bookings, self._sales, self._gifts]
        )
        changes = booking_changes | sale_changes | gift_changes
        changes[budgets.JOURNAL] = materialize(
            budgets.filter_new_postings(books, self._entries(changes))
        )
        changes |= {
            THEATER_COMPANY: self._companies(changes[budgets.JOURNAL]),
            DATES: self._dates(changes),
        }

        staged_dirs = run_concurrently(
            books.spark,
            lambda table: books.prepare(table, changes[table], STEP),
            changes,
        )
        for step, month in enumerate(self._months):
            books.clear(THEATER_COMPANY)
            for table, dirs_by_step in zip(changes, staged_dirs):
                if str(step) in dirs_by_step:
                    books.include(table, dirs_by_step[str(step)])
            budgets.advance_close_watermark(books, _next_month(month))
            books.notes[_REPLAY_WATERMARK_KEY] = _next_month(month).isoformat()
            books.commit()
            logger.info("replayed %s", f"{month:%Y-%m}")

    def _copy_and_price_stored_tables(self) -> None:
        books = self._books
        stored_seats = books.read(TICKET_SHOW).select(*SEAT_KEY)
        seats = with_first_payment(stored_seats, books.read(PAYMENT_DATE), "left")
        skewed_keys = find_skewed_performances(stored_seats)
        writes = [
            partial(
                books.replace,
                TICKET_SHOW,
                price_seats_in_order(seats, crowded=skewed_keys).sortWithinPartitions(
                    "dat"
                ),
            ),
            partial(books.copy_in, REPRESENTATION, TICKETS, PAYMENT_DATE, DONATION),
            partial(
                books.append,
                DATES,
                find_new_dates(books, *map(books.read, _DATED_TABLES)),
            ),
        ]
        run_concurrently(books.spark, operator.call, writes)

    def _step_of(self, day: Column) -> Column:
        """Return a date's month offset from the start of the batch. Earlier dates are clamped to 0."""
        return F.greatest(
            (F.year(day) - self._start.year) * 12 + F.month(day) - self._start.month,
            F.lit(0),
        )

    def _judged(
        self,
        feed: Table,
        validate: Callable[..., DataFrame],
        accepted_log: Table,
        rejected_log: Table,
    ) -> Changes:
        """Validate the batch's unprocessed feed rows in event-time order.

        Return the rows to append to each log, or an empty dict if there is nothing to process.
        """
        end_of_year = F.lit(f"{self._start.year:04}-12-31 23:59:59.999999").cast(
            "timestamp_ntz"
        )
        event_time = F.coalesce(_TIME_COLUMNS[feed], end_of_year)
        in_batch = (F.to_date(event_time) < self._end) & (
            F.lit(self._opens_year) | (F.to_date(event_time) >= self._start)
        )
        unprocessed = intake.filter_unprocessed(
            self._books,
            self._books.read(feed).where(in_batch),
            accepted_log,
            rejected_log,
        )
        if unprocessed.isEmpty():
            return {}
        validated = validate(
            self._books.tables,
            unprocessed,
            turn=F.struct(event_time.alias("time"), "seq"),
        )
        validated = materialize(validated.withColumn(STEP, self._step_of(event_time)))
        return {
            accepted_log: validated.where(is_accepted()),
            rejected_log: validated.where(~is_accepted()),
        }

    def _bookings(self) -> Changes:
        logs = self._judged(
            BOOKING_FEED,
            bookings.judge_requests,
            intake.ACCEPTED_BOOKINGS,
            intake.REJECTED_BOOKINGS,
        )
        return logs and logs | {
            REPRESENTATION: bookings.performances_of(
                logs[intake.ACCEPTED_BOOKINGS], STEP
            )
        }

    def _sales(self) -> Changes:
        logs = self._judged(
            TICKET_FEED, sales.judge_sales, intake.ACCEPTED_SALES, intake.REJECTED_SALES
        )
        return (
            logs
            and logs
            | compute_seating(
                self._books, logs[intake.ACCEPTED_SALES], len(self._months)
            ).additions
        )

    def _gifts(self) -> Changes:
        accepted_log, rejected_log = VALIDATION_SPECS[DONATION].logs
        logs = self._judged(
            DONATION_FEED, gifts.judge_gifts, accepted_log, rejected_log
        )
        budgets.ingest_gifts(self._books)
        return logs and logs | {DONATION: gifts.donations_of(logs[accepted_log])}

    def _added(self, changes: Changes, table: Table) -> DataFrame:
        return (
            changes[table]
            if table in changes
            else self._books.read(table).limit(0).withColumn(STEP, F.lit(0))
        )

    def _entries(self, changes: Changes) -> DataFrame:
        books = self._books
        new_gifts = self._added(changes, DONATION).withColumn("dat", F.col("given_on"))
        all_gifts = books.read(budgets.ACCEPTED_GIFTS).unionByName(
            new_gifts.select(*budgets.ACCEPTED_GIFTS.columns)
        )
        instalments = budgets.instalments_due(all_gifts, self._end - timedelta(days=1))
        due_entries = [
            budgets.build_performance_entries(
                self._added(changes, REPRESENTATION), STEP
            ),
            instalments.withColumn(STEP, self._step_of(F.col("dat"))),
            self._box_office(self._added(changes, TICKET_SHOW)),
        ]
        if self._opens_year:
            backlog = [
                budgets.build_performance_entries(books.read(REPRESENTATION)),
                budgets.late_seat_credits(books),
            ]
            due_entries += [entries.withColumn(STEP, F.lit(0)) for entries in backlog]
        return union_all(budgets.as_journal(entries, STEP) for entries in due_entries)

    def _box_office(self, new_seats: DataFrame) -> DataFrame:
        """Build each month's closing entries, plus its credits for late-arriving seats in months already closed."""
        is_open = in_period(budgets.get_close_watermark(self._books), None)
        stored_seats = self._books.read(TICKET_SHOW).where(
            is_open & (F.col("dat") < self._end)
        )
        seats = new_seats.select(*SEAT_KEY, STEP).union(
            stored_seats.select(*SEAT_KEY, F.lit(0))
        )
        close_step = F.when(is_open, self._step_of(F.col("dat"))).otherwise(-1)
        credits = seats.groupBy(
            F.col("id_theater_hall").alias("id_theater"),
            first_of_next_month("dat").alias("dat"),
            (F.col(STEP) > close_step).alias("is_late"),
            F.greatest(STEP, close_step).alias(STEP),
        ).agg(total("price_ticket").alias("amount"), F.count("*").alias("seats"))
        arrival_month = F.when(
            F.col("is_late"),
            F.date_format(F.add_months(F.lit(self._start), STEP), "yyyy-MM"),
        )
        return credits.where(F.col(STEP) < len(self._months)).withColumns(
            {
                "kind": F.when(F.col("is_late"), budgets.LATE_BOX_OFFICE).otherwise(
                    postings.BOX_OFFICE
                ),
                "origin": F.concat_ws("|", budgets.month_credited(), arrival_month),
            }
        )

    def _companies(self, journal: DataFrame) -> DataFrame:
        """Return a full snapshot of the company table as of each month end."""

        def explode_steps_from(first_step: Column) -> Column:
            return F.explode(F.sequence(first_step, F.lit(len(self._months) - 1)))

        monthly_totals = journal.groupBy("id_theater", STEP).agg(
            total("amount").alias("amount"), F.max("dat").alias("dat")
        )
        running_totals = postings.sum_per_theater(
            monthly_totals.withColumn(STEP, explode_steps_from(F.col(STEP))), STEP
        )
        companies = self._books.read(THEATER_COMPANY).withColumn(
            STEP, explode_steps_from(F.lit(0))
        )
        return postings.apply_changes(companies, running_totals, STEP)

    def _dates(self, changes: Changes) -> DataFrame:
        dates = union_all(
            self._added(changes, table).select("dat", STEP) for table in _DATED_TABLES
        )
        return (
            dates.groupBy("dat")
            .agg(F.min(STEP).alias(STEP))
            .join(self._books.read(DATES), "dat", "left_anti")
        )
