"""Read-only queries that run the rules and audits against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stagebook.rules import audits, bookings, pricing, rebooking, sales
from stagebook.rules.verdicts import is_accepted
from stagebook.sources.books import open_tables
from stagebook.sources.schemas import REPRESENTATION, SHOW_KEY
from stagebook.standard import STORED_AS_OF


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels and keys that violate a uniqueness constraint."""
    return audits.duplicate_keys(open_tables(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming bookings and sales that lack a required value."""
    return audits.null_violations(open_tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign-key values that have no parent row."""
    return audits.orphan_rows(open_tables(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings and numbers that exceed their declared sizes."""
    return audits.domain_violations(open_tables(spark, data_dir))


def parse_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the day-first dates of booking requests and flag invalid ones."""
    return bookings.parse_booking_dates(open_tables(spark, data_dir).booking_feed)


def hall_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests for a hall that is already booked or requested on the same date."""
    tables = open_tables(spark, data_dir)
    return bookings.double_bookings(
        tables.representation, tables.booking_feed, "hall_taken"
    )


def show_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests for a show that is already booked or requested on the same date."""
    tables = open_tables(spark, data_dir)
    return bookings.double_bookings(
        tables.representation, tables.booking_feed, "show_taken"
    )


def rebooking_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer each request rejected as a double booking the next day on which its hall and its show are free."""
    tables = open_tables(spark, data_dir)
    return rebooking.rebooking_offers(tables, tables.booking_feed)


def unknown_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag booking requests for a show that the company doesn't have."""
    tables = open_tables(spark, data_dir)
    return bookings.unknown_shows(
        tables, tables.booking_feed.select("seq", *SHOW_KEY)
    ).distinct()


def unknown_halls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag booking requests that reference an unknown hall."""
    tables = open_tables(spark, data_dir)
    return bookings.unknown_halls(
        tables, tables.booking_feed.select("seq", "id_theater_hall")
    ).distinct()


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored schedule for double bookings and unknown shows or halls."""
    return bookings.schedule_audit(open_tables(spark, data_dir))


def normalize_cost_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the signs of each performance's amounts according to whether it is home or away."""
    return bookings.normalize_cost_signs(
        open_tables(spark, data_dir).representation.select(*REPRESENTATION.columns)
    )


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tickets that reference an unknown customer."""
    tables = open_tables(spark, data_dir)
    return sales.unknown_customers(tables.tickets, tables.theater_customer)


def tariff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tickets whose price doesn't match the fare for the claimed status."""
    return sales.tariff_violations(open_tables(spark, data_dir).tickets)


def derive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment rows that ingesting the sales feed would write."""
    tables = open_tables(spark, data_dir)
    return sales.to_payment_rows(
        sales.judge_sales(tables, tables.ticket_feed).where(is_accepted())
    )


def ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that don't have exactly one ticket row, one payment and one seat."""
    return sales.ticket_reconciliation(open_tables(spark, data_dir))


def dynamic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every paid seat by lead time and hall occupancy at the time of purchase."""
    tables = open_tables(spark, data_dir)
    return pricing.dynamic_price(tables.ticket_show, tables.payment_date)


def price_quotes(
    spark: SparkSession, data_dir: str, *, today: date = STORED_AS_OF
) -> DataFrame:
    """Return the box office's seat prices for each upcoming performance as of ``today``."""
    tables = open_tables(spark, data_dir)
    return pricing.price_quotes(tables.representation, tables.ticket_show, today)


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lost to last-minute discounts, by hall and month."""
    tables = open_tables(spark, data_dir)
    return pricing.discount_cost(tables.ticket_show, tables.payment_date)
