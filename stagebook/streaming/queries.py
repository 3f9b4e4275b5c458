"""Query entry points that run the streaming jobs on a data directory.

Each processes all available input and returns its cumulative results. Rerunning with the same
``target`` resumes from the checkpoint. See ``StreamJob`` for the options.
"""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from stagebook.plans import intake
from stagebook.sources.schemas import (
    BOOKING_FEED,
    DONATION,
    PAYMENT_DATE,
    REPRESENTATION,
    TICKET_FEED,
    TICKET_KEY,
    TICKET_SHOW,
)
from stagebook.streaming import accounts, sales
from stagebook.streaming.runner import StreamJob, StreamOptions


def stream_booking_admission(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Accept or reject booking requests as they arrive. The persisted schedule tracks occupied slots."""
    job = StreamJob(spark, "booking_admission", data_dir, **options)
    return intake.booking_verdicts(
        job.run(job.follow(BOOKING_FEED), intake.admit_bookings)
    )


def stream_ticket_intake(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Validate incoming sales and record each valid ticket once, with its payment and priced seat."""
    job = StreamJob(spark, "ticket_intake", data_dir, **options)
    accepted_sales = job.run(job.follow(TICKET_FEED), intake.record_sales).read(
        intake.ACCEPTED_SALES
    )
    return accepted_sales.select(
        *TICKET_KEY, "seq", "dat", "id_theater_hall", "id_customer", "paid_on"
    )


def stream_performance_takings(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Record valid sales and incrementally update each performance's seat counts and actual revenue."""
    job = StreamJob(spark, "performance_takings", data_dir, **options)
    return job.run(job.follow(TICKET_FEED), sales.update_takings).read(
        sales.PERFORMANCE_REVENUE
    )


def stream_dynamic_price(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Price each incoming sale based on the days until the performance and the seats sold so far."""
    job = StreamJob(spark, "dynamic_price", data_dir, **options)
    priced_sales = job.run(job.follow(TICKET_FEED), sales.price_sales).read(
        sales.PRICED_SALES
    )
    return priced_sales.select(
        "seq", "lead_days", "sold_before", "factor", "price_paid"
    )


def stream_sell_out_alerts(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Emit one alert per performance, on the sale that reaches hall capacity."""
    job = StreamJob(spark, "sell_out_alerts", data_dir, **options)
    return job.run(job.follow(TICKET_FEED), sales.alert_sell_outs).read(
        sales.SELL_OUT_ALERTS
    )


def stream_popular_shows(
    spark: SparkSession, data_dir: str, *, k: int = 5, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Maintain a weekly ranking of the top ``k`` shows by tickets sold."""
    job = StreamJob(spark, "popular_shows", data_dir, **options)
    weekly_totals = sales.aggregate_weekly_sales(job.follow(TICKET_FEED))
    return job.run(weekly_totals, partial(sales.update_chart, k=k), "update").read(
        sales.WEEKLY_CHART
    )


def stream_budget(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Update each theatre's budget as performances, donations and seats arrive."""
    job = StreamJob(spark, "budget", data_dir, **options)
    accounts.initialize_live_budgets(job.books())
    changes = accounts.aggregate_budget_changes(
        job.follow(DONATION), job.follow(REPRESENTATION), job.follow(TICKET_SHOW)
    )
    return job.run(changes, accounts.upsert_budgets, "update").read(
        accounts.LIVE_BUDGETS
    )


def stream_monthly_box_office(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Post each host's revenue once a month has closed. Seats are expected to arrive in date order."""
    job = StreamJob(spark, "monthly_box_office", data_dir, **options)
    monthly_revenue = accounts.aggregate_monthly_revenue(job.follow(TICKET_SHOW))
    books = job.run(
        monthly_revenue,
        accounts.post_closed_months,
        settings=accounts.STRICT_WATERMARK_CONF,
    )
    return books.read(accounts.CLOSED_MONTHS)


def stream_unpaid_seats(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Join seats to payments as they arrive, and return the seats not paid by the performance date."""
    job = StreamJob(spark, "unpaid_seats", data_dir, **options)
    events = accounts.union_seats_and_payments(
        job.follow(TICKET_SHOW), job.follow(PAYMENT_DATE)
    )
    return job.run(events, accounts.update_unpaid_seats).read(accounts.UNPAID_SEATS)
