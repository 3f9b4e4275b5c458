"""Batch inserts into any stored table, validated against its constraints and business rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import signed_amounts
from stagebook.functions.dates import DAY_FIRST_FORMAT
from stagebook.operators.joins import anti_join, semi_join_history, union_all
from stagebook.plans.intake import filter_unprocessed
from stagebook.plans.known_dates import find_new_dates
from stagebook.plans.loading import append_or_quarantine
from stagebook.rules.bookings import judge_requests, performances_of
from stagebook.rules.gifts import donations_of, judge_gifts
from stagebook.rules.sales import judge_sales, to_payment_rows, tickets_of
from stagebook.rules.verdicts import VERDICT_COLUMNS, is_accepted
from stagebook.session import run_concurrently
from stagebook.sources.books import Books
from stagebook.sources.schemas import (
    AMOUNTS,
    BOOKING_FEED,
    DATES,
    DONATION,
    DONATION_FEED,
    PAYMENT_DATE,
    REPRESENTATION,
    TICKET_FEED,
    TICKETS,
    TOTAL,
    Table,
)


@dataclass(frozen=True)
class ValidationSpec:
    """A table's feed, validation function, feed-to-table row mapping and amount columns."""

    feed: Table
    judge: Callable[..., DataFrame]
    rows_of: Callable[[DataFrame], DataFrame]
    amounts: tuple[str, ...]

    @property
    def logs(self) -> tuple[Table, Table]:
        """The log tables for inserted and rejected rows, including their violations and error codes."""
        inserted_log = self.feed.extended(
            f"inserted_{self.feed.name}", **VERDICT_COLUMNS
        )
        return inserted_log, inserted_log.extended(f"refused_{self.feed.name}")


VALIDATION_SPECS = {
    REPRESENTATION: ValidationSpec(
        BOOKING_FEED, judge_requests, performances_of, AMOUNTS
    ),
    TICKETS: ValidationSpec(TICKET_FEED, judge_sales, tickets_of, ("price_ticket",)),
    DONATION: ValidationSpec(
        DONATION_FEED, judge_gifts, donations_of, ("price_donation",)
    ),
}


def append_validated(
    books: Books, table: Table, df: DataFrame, paid_on: date | None = None
) -> DataFrame:
    """Append the valid rows to a stored table, quarantine the rest, and return the appended rows.

    Performances, tickets and gifts also go through the business rules, which normalize the signs of a
    performance's amounts and create a ticket's payment. Rows in the feed's schema are processed in ascending
    seq and validated only once. Rows in the table's own schema are unordered, so either of two conflicting rows
    may be accepted, and tickets are paid on ``paid_on`` (default: today). Replaying a batch adds nothing to the table.
    """
    return append_batches(books, {table: df}, paid_on)[table]


def append_batches(
    books: Books, batches: Mapping[Table, DataFrame], paid_on: date | None = None
) -> dict[Table, DataFrame]:
    """Like ``append_validated``, but for several tables concurrently. No table may be a parent of another."""

    def append_batch(table: Table) -> list[DataFrame]:
        """Append one batch and return the rows added to its table, followed by any added to other tables."""
        if table not in VALIDATION_SPECS:
            return [
                append_or_quarantine(
                    books,
                    table,
                    batches[table].select(*table.columns).distinct(),
                    stored=books.read(table),
                )
            ]
        accepted = _validate_and_log_new_rows(
            books, VALIDATION_SPECS[table], batches[table], paid_on or date.today()
        )
        inserts = {table: VALIDATION_SPECS[table].rows_of(accepted)}
        if table is TICKETS:
            existing_payments = semi_join_history(
                inserts[table], books.read(PAYMENT_DATE), TICKETS.key
            )
            inserts[PAYMENT_DATE] = anti_join(
                to_payment_rows(accepted), existing_payments, PAYMENT_DATE.key
            )
        return list(books.append_all(inserts).values())

    copied = books.copy_in(*batches, *([PAYMENT_DATE] if TICKETS in batches else []))
    written = run_concurrently(books.spark, append_batch, batches)
    books.append(
        DATES, find_new_dates(books, *copied.values(), *chain.from_iterable(written))
    )
    return {
        table: appended[0].select(*table.columns)
        for table, appended in zip(batches, written)
    }


def insertion_report(books: Books) -> DataFrame:
    """Return table_name, seq and violations for every feed row validated so far, with the amount if inserted."""
    return union_all(
        log_df.select(
            F.lit(table.name).alias("table_name"),
            "seq",
            "violations",
            F.when(
                is_accepted(),
                sum(signed_amounts().get(name, F.col(name)) for name in spec.amounts),
            )
            .cast(TOTAL)
            .alias("amount"),
        )
        for table, spec in VALIDATION_SPECS.items()
        for log_df in map(books.read, spec.logs)
    )


def _validate_and_log_new_rows(
    books: Books, spec: ValidationSpec, df: DataFrame, paid_on: date
) -> DataFrame:
    """Validate and log the unprocessed rows, and return the accepted ones as feed rows."""
    inserted_log, rejected_log = spec.logs
    missing_cols = [column for column in spec.feed.columns if column not in df.columns]
    if "seq" in missing_cols:
        # Rejected rows without a seq can be retried, since the parent row may have arrived in the meantime.
        unprocessed = filter_unprocessed(
            books, _to_feed_rows(df, spec.feed, paid_on), inserted_log
        )
    else:
        unprocessed = filter_unprocessed(books, df, inserted_log, rejected_log)
    return books.append_split(
        spec.judge(books.tables, unprocessed, optional=missing_cols),
        is_accepted(),
        inserted_log,
        rejected_log,
    )


def _to_feed_rows(df: DataFrame, feed: Table, paid_on: date) -> DataFrame:
    """Convert a table's rows to its feed's schema, using a hash of each row as its seq."""
    exprs = {
        name: F.date_format(name, DAY_FIRST_FORMAT) if dtype == "date" else F.col(name)
        for name, dtype in df.dtypes
    }
    exprs.setdefault("id_theater_company", F.col("id_theater"))
    exprs |= {
        "seq": F.xxhash64(F.to_json(F.struct(*sorted(df.columns)))),
        "sold_at": F.lit(paid_on),
    }
    return df.select(
        *(
            exprs.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in feed.columns.items()
        )
    )
