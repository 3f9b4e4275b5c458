"""Write jobs exposed as queries on a data directory.

``data_dir`` is read-only. Each job writes to ``target`` and returns a summary of the resulting
state. Jobs that share a target build on each other's output. Without a target, a job is a
dry run in a temporary directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.operators.joins import union_all
from stagebook.plans import (
    appending,
    budgets,
    exchange,
    intake,
    key_audit,
    loading,
    printing,
    replay,
)
from stagebook.reports.queries import tour_cities
from stagebook.rules.bookings import performances_of
from stagebook.session import run_concurrently, temporary_settings
from stagebook.sources.books import Books, open_tables
from stagebook.sources.folders import create_scratch_folder
from stagebook.sources.schemas import (
    BOOKING_FEED,
    DONATION,
    DONATION_FEED,
    PAYMENT_DATE,
    TICKET_FEED,
    TICKET_SHOW,
    TICKETS,
)
from stagebook.sources.text_files import COMPRESSION, FORMAT_OPTIONS
from stagebook.standard import (
    CLOSING_DATES,
    FEED_YEAR,
    INSTALMENT_DATES,
    MID_YEAR_CLOSE,
    PERIOD_START,
    TOUR_END,
)


def load_database(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the books from the stored tables, quarantining rows that violate a constraint."""
    source = open_tables(spark, data_dir)
    books = Books(spark, target, data_dir)
    loading.load_database(source, books)
    books.commit()
    return loading.load_counts(source, books)


def append_validated(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate the three feeds, append the valid rows to their tables, and report each row's rule violations."""
    books = Books(spark, target, data_dir)
    appending.append_batches(
        books,
        {
            table: books.read(spec.feed)
            for table, spec in appending.VALIDATION_SPECS.items()
        },
    )
    books.commit()
    return appending.insertion_report(books)


def primary_key_audit(
    spark: SparkSession, data_dir: str, *, target: str | None = None, feeds: bool = True
) -> DataFrame:
    """Check the stored tables' primary keys, with and without the feeds appended, and publish the violations."""
    return key_audit.audit_primary_keys(
        spark,
        open_tables(spark, data_dir),
        target or create_scratch_folder(spark),
        feeds,
    )


def import_text_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Round-trip the stored tables through both CSV and JSON Lines, and return control totals."""
    output_dir = target or create_scratch_folder(spark)

    def round_trip(text_format: str) -> DataFrame:
        export_dir = f"{output_dir}/{text_format}"
        books_dir = f"{output_dir}/{text_format}_books"
        exchange.export_text_files(
            spark, open_tables(spark, data_dir), export_dir, text_format
        )
        totals = load_text_files(
            spark, export_dir, target=books_dir, text_format=text_format
        )
        return totals.select(F.lit(text_format).alias("format"), "*")

    # The two imports share the session, so the settings must stay in effect until both finish.
    with temporary_settings(spark, exchange.IMPORT_SETTINGS):
        return union_all(run_concurrently(spark, round_trip, FORMAT_OPTIONS))


def load_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    text_format: str = "csv",
) -> DataFrame:
    """Rebuild the books from one directory of CSV or JSON Lines files per table, and return control totals."""
    books = Books(spark, target)
    exchange.import_text_files(books, data_dir, text_format)
    books.commit()
    return exchange.control_totals(books.tables)


def export_text_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    text_format: str = "csv",
    compression: str = COMPRESSION,
) -> DataFrame:
    """Export the stored tables as CSV or JSON Lines, and return control totals for downstream reconciliation."""
    tables = open_tables(spark, data_dir)
    exchange.export_text_files(
        spark, tables, target or create_scratch_folder(spark), text_format, compression
    )
    return exchange.control_totals(tables)


def export_monthly_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export performances, seats and payments as Parquet partitioned by month, and return monthly totals."""
    return exchange.export_monthly_tables(
        spark, open_tables(spark, data_dir), target or create_scratch_folder(spark)
    )


def booking_intake(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Add valid booking requests to the schedule, and return each request's validation result."""
    books = Books(spark, target, data_dir)
    intake.admit_bookings(books, books.read(BOOKING_FEED))
    books.commit()
    return intake.booking_verdicts(books)


def amend_performance_costs(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge each performance's latest corrected amounts from the booking feed into the schedule."""
    books = Books(spark, target, data_dir)
    schedule = intake.amend_performance_costs(books, books.read(BOOKING_FEED))
    books.commit()
    return schedule


def ticket_sale_intake(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Record a ticket, a payment and a priced seat for each valid sale, and return each sale's validation result."""
    books = Books(spark, target, data_dir)
    intake.record_sales(
        books, books.read(TICKET_FEED), TICKETS, PAYMENT_DATE, TICKET_SHOW
    )
    books.commit()
    return intake.sale_verdicts(books)


def booking_budget_update(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Ingest booking requests and post the accepted ones to the budgets of their producers and hosts."""
    books = Books(spark, target, data_dir)
    intake.admit_bookings(books, books.read(BOOKING_FEED))
    budgets.post_entries(
        books,
        budgets.build_performance_entries(
            performances_of(books.read(intake.ACCEPTED_BOOKINGS))
        ),
    )
    books.commit()
    companies = budgets.with_posting_aggregates(
        books, {"bookings": budgets.count_postings(*postings.PERFORMANCE_KINDS)}
    )
    return companies.select("id_theater", "bookings", "budget", "budget_month")


def donation_budget_update(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Credit donors' gifts to the budgets of the companies that receive them."""
    books = Books(spark, target, data_dir)
    budgets.post_entries(books, budgets.ingest_gifts(books))
    books.commit()
    aggregates = {
        "gifts": budgets.count_postings(postings.DONATION),
        "donated": budgets.sum_postings(postings.DONATION),
    }
    return budgets.with_posting_aggregates(books, aggregates).select(
        "id_theater", *aggregates, "budget"
    )


def gift_instalment_run(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_dates: Sequence[date] = INSTALMENT_DATES,
) -> DataFrame:
    """Ingest new gifts, post all gifts' monthly instalments due by each run date, and report outstanding pledges."""
    books = Books(spark, target, data_dir)
    appending.append_validated(books, DONATION, books.read(DONATION_FEED))
    gifts = budgets.ingest_gifts(books)
    for run_date in run_dates:
        budgets.post_entries(books, budgets.instalments_due(gifts, run_date))
        books.commit()
    return budgets.instalment_accounts(books)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_dates: Sequence[date] = CLOSING_DATES,
) -> DataFrame:
    """On each run date, credit hosts with the ticket revenue of completed months not yet credited."""
    books = Books(spark, target, data_dir)
    for run_date in run_dates:
        budgets.post_entries(books, budgets.close_months(books, run_date))
        books.commit()
    aggregates = {
        "months": budgets.count_postings(postings.BOX_OFFICE),
        "box_office": budgets.sum_postings(postings.BOX_OFFICE),
    }
    return budgets.with_posting_aggregates(books, aggregates).select(
        "id_theater", *aggregates, "budget", "budget_month"
    )


def credit_late_seats(spark: SparkSession, data_dir: str, *, target: str) -> DataFrame:
    """Credit hosts for seats that arrived after their month was closed, and return all such credits."""
    books = Books(spark, target, data_dir)
    budgets.post_entries(books, budgets.late_seat_credits(books))
    books.commit()
    return budgets.late_seat_accounts(books)


def late_seat_credits(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = MID_YEAR_CLOSE,
) -> DataFrame:
    """Close the months before the run date, then ingest the sales feed and credit its late-arriving seats."""
    books = Books(spark, target, data_dir)
    budgets.post_entries(books, budgets.close_months(books, run_date))
    books.commit()
    intake.record_sales(books, books.read(TICKET_FEED))
    books.commit()
    return credit_late_seats(spark, data_dir, target=books.folder)


def replay_all_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    year: int = FEED_YEAR,
    months_per_step: int = 12,
) -> DataFrame:
    """Replay a year of bookings, sales, gifts and closes through every rule, month by month, and return the budgets."""
    books = Books(spark, target, data_dir)
    replay.replay_year(books, year, months_per_step)
    aggregates = {
        "performances": budgets.count_postings(*postings.PERFORMANCE_KINDS),
        "performance_result": budgets.sum_postings(*postings.PERFORMANCE_KINDS),
        "donated": budgets.sum_postings(postings.DONATION),
        "box_office": budgets.sum_postings(
            postings.BOX_OFFICE, budgets.LATE_BOX_OFFICE
        ),
    }
    return budgets.with_posting_aggregates(books, aggregates).select(
        "id_theater", *aggregates, "budget", "budget_month"
    )


def tour_report_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    start: date = PERIOD_START,
    end: date = TOUR_END,
    company: str | None = None,
) -> DataFrame:
    """Publish the tour report as text, one sentence per company, date, city and show."""
    tour_stops = tour_cities(spark, data_dir, start=start, end=end, company=company)
    return printing.print_report(
        "tour_cities", tour_stops, target or create_scratch_folder(spark)
    )


def report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    reports: Sequence[str] = tuple(printing.STANDARD_REPORTS),
    start: date | None = None,
    end: date | None = None,
    day: date | None = None,
    show: str | None = None,
    company: str | None = None,
    theater: str | None = None,
    expected_revenue: Decimal | None = None,
    price: Decimal | None = None,
    k: int | None = None,
) -> DataFrame:
    """Publish the standard reports as text, one directory each, and return their line counts.

    Each parameter that is set is passed to every report that accepts it.
    """
    date_params = {"start": start, "end": end, "day": day}
    label_params = {"show": show, "company": company, "theater": theater}
    numeric_params = {"expected_revenue": expected_revenue, "price": price, "k": k}
    overrides = {
        name: value
        for name, value in (date_params | label_params | numeric_params).items()
        if value is not None
    }
    return printing.print_reports(
        spark, data_dir, target or create_scratch_folder(spark), reports, overrides
    )
