"""Tests for queries on a small synthetic theater network with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stagebook.registry import QUERIES
from tests.support import bag, write_source

JAN_1 = "2015-01-01"
JAN_2 = "2015-01-02"
JAN_5 = "2015-01-05"
FEB_1 = "2016-02-01"
JUNE = "2022-06-01"
OVERLENGTH_STRING = "x" * 51

# Company 1 (Owls) performs Dusk twice at its home hall (Mill), once at the Barn and once more at home. Company 2
# (based at the Barn) and its show have null labels. It performs at the Mill, then at a hall missing from theater_hall.
SOURCE_ROWS = {
    "theater_hall": [
        (1, "Mill", 2, "Lyon"),
        (2, "Barn", 100, None),
        (2, "Mill", 10_000, "Nice"),
    ],
    "theater_company": [(1, "Owls", 2, 0), (2, None, 100, 10_000_000)],
    "shows": [(1, "Dusk", 1), (2, None, 2), (3, "Idle", 1), (4, "Idle", 1)],
    "theater_customer": [
        (1, None, None, "normal"),
        (1, OVERLENGTH_STRING, 9999, "child"),
    ],
    "representation": [
        (JAN_1, 1, 1, 1, 2, -5, -10, 7, 20),
        (JAN_2, 1, 1, 1, 2, 0, -10, 0, None),
        (JAN_5, 1, 1, 2, 100, -5, -10, 100, -20),
        (FEB_1, 1, 1, 1, 2, 0, 0, 0, 0),
        (JAN_5, 2, 2, 1, 2, None, -1, -41, -1),
        (JUNE, 2, 2, 7, 3, -3, 0, 10, 0),
    ],
    "tickets": [
        (1, None, 25, 1, 1, 1, "normal"),
        (2, None, 10, 1, 1, 1, "child"),
        (3, None, 25, 1, 1, 2, None),
        (4, None, 25, 1, 1, 1, "student"),
        (4, None, 20, 1, 1, 1, None),
        (6, None, 25, 2, 2, 1, None),
    ],
    "ticket_show": [
        (JAN_1, 1, 25, 1, 1, 1, 2),
        (JAN_1, 2, 10, 1, 1, 1, 2),
        (JAN_1, 3, 25, 1, 1, 1, 2),
        (FEB_1, 4, 25, 1, 1, 1, 2),
        (JAN_5, 5, 20, 1, 1, 2, 100),
        (JAN_2, 6, 25, 2, 2, 2, 100),
    ],
    "payment_date": [
        (JAN_1, 1, 25, 1, 1),
        (JAN_1, 2, 10, 1, 1),
        (JAN_2, 3, 25, 1, 1),
        ("2016-01-16", 4, 25, 1, 1),
        (FEB_1, 4, 25, 1, 1),
        (JAN_2, 6, 25, 2, 2),
    ],
    "booking_feed": [
        (1, None, "01-01-2015", 3, 1, 1, 2, 0, 0, 0, 0),
        (2, None, "01-01-2015", 1, 1, 2, 100, 0, 0, 0, 0),
        (3, None, "09-09-2022", 9, 1, 8, 2, 0, 0, 0, 0),
        *[(4, None, "09-09-2022", 9, 1, 8, 2, 0, 0, 0, 0)] * 2,
        (5, None, None, 1, 1, None, 2),
        (6, None, "01-01-2015", 1, 1, 1, 2, 0, 0, 0, 0),
    ],
    "ticket_feed": [
        *[(1, "2022-03-04 23:59", JUNE, 7, None, 10, 1, 1, 1, 2, 1, "child")] * 2,
        (2, "2022-03-01 10:00", JUNE, 7, None, 10, 1, 1, 1, 2, 1, "child"),
        (3, None, JUNE, 8, OVERLENGTH_STRING, 25, 1, 1, 1, 2, None, None),
    ],
}


def format_tour_line(company, day, city, show):
    return (
        f"La ville où joue la compagnie {company} à la date {day} est : {city} . Le spectacle joué est : {show}",
    )


EXPECTED = {
    "hall_double_bookings": [
        (1, 1, JAN_1, "schedule", "hall_taken", -20001),
        (4, 8, "2022-09-09", "request", "hall_taken", -20001),
        (6, 1, JAN_1, "schedule", "hall_taken", -20001),
    ],
    "show_double_bookings": [
        (2, 1, 1, JAN_1, "schedule", "show_taken", -20002),
        (4, 9, 1, "2022-09-09", "request", "show_taken", -20002),
        (6, 1, 1, JAN_1, "schedule", "show_taken", -20002),
    ],
    "rebooking_offers": [
        (1, "hall_taken", JAN_1, "2015-01-03", 2),
        (2, "show_taken", JAN_1, "2015-01-03", 2),
    ],
    "unknown_halls": [
        (seq, hall, "unknown_hall", -20003) for seq, hall in [(3, 8), (4, 8), (5, None)]
    ],
    "unknown_customers": [(3, 25, 1, 1, 2, "unknown_customer", -20000)],
    "derive_payments": [("2022-03-04", 7, 10, 1, 1)],
    "duplicate_keys": [
        ("hall_id", "2", 2),
        ("hall_label", "Mill", 2),
        ("ticket", "4|1|1", 2),
        ("new_ticket", "7|10.00|1|1", 2),
        ("new_performance", "09-09-2022|9|1|8|2", 2),
    ],
    "null_violations": [
        ("booking_feed", 5, "dat,id_theater_hall"),
        ("ticket_feed", 3, "sold_at,id_customer"),
    ],
    "domain_violations": [
        ("theater_hall", "hall_capacity", "10000", 1),
        ("theater_company", "budget", "10000000.00", 1),
        ("theater_customer", "name_customer", OVERLENGTH_STRING, 1),
        ("ticket_feed", "label_ticket", OVERLENGTH_STRING, 1),
    ],
    "ticket_reconciliation": [
        (4, 25, 1, 1, 1, 2, 1, "2016-01-16", FEB_1),
        (4, 20, 1, 1, 1, 0, 0, None, None),
        (5, 20, 1, 1, 0, 0, 1, None, JAN_5),
    ],
    "performance_postings": [
        (1, JAN_1, "home", -30),
        (1, JAN_2, "home", -10),
        (1, JAN_5, "producer", 65),
        (2, JAN_5, "host", -100),
        (1, FEB_1, "home", 0),
        (2, JAN_5, "producer", 39),
        (1, JAN_5, "host", -41),
        (2, JUNE, "producer", 7),
    ],
    "box_office_postings": [
        (1, "2015-02-01", "box_office", 60),
        (1, "2016-03-01", "box_office", 25),
        (2, "2015-02-01", "box_office", 45),
    ],
    "tour_stops": [
        (1, 1, 1, 1, JAN_1, JAN_2, 2, 0, None),
        (1, 1, 2, 2, JAN_5, JAN_5, 1, 5, 3),
        (1, 1, 3, 1, FEB_1, FEB_1, 1, 0, 392),
        (2, 2, 1, 1, JAN_5, JAN_5, 1, 0, None),
        (2, 2, 2, 7, JUNE, JUNE, 1, 3, 2704),
    ],
    "tour_report_lines": [
        format_tour_line("Owls", "01-01-2015", "Lyon", "Dusk"),
        format_tour_line("Owls", "02-01-2015", "Lyon", "Dusk"),
        format_tour_line("Owls", "05-01-2015", "", "Dusk"),
        format_tour_line("Owls", "05-01-2015", "Nice", "Dusk"),
        format_tour_line("Owls", "01-02-2016", "Lyon", "Dusk"),
        format_tour_line("", "05-01-2015", "Lyon", ""),
    ],
    "box_office_rollup": [
        ("network", None, None, None, 6, 130, 4),
        ("city", "Lyon", None, None, 4, 85, 2),
        ("city", None, None, None, 2, 45, 2),
        ("hall", "Lyon", 1, None, 4, 85, 2),
        ("hall", None, 2, None, 2, 45, 2),
        ("hall_year", "Lyon", 1, 2015, 3, 60, 1),
        ("hall_year", "Lyon", 1, 2016, 1, 25, 1),
        ("hall_year", None, 2, 2015, 2, 45, 2),
    ],
    "seat_inventory_exceptions": [
        (JAN_1, 1, 1, 1, 2, "oversold", 3, 60),
        (JAN_2, 1, 1, 1, 2, "unsold", 0, 0),
        (JAN_5, 2, 2, 1, 2, "unsold", 0, 0),
        (JUNE, 2, 2, 7, 3, "unsold", 0, 0),
        (JAN_2, 2, 2, 2, 100, "unscheduled", 1, 25),
    ],
    "break_even_prices": [
        (JAN_1, 1, 1, 1, 2, 30, 15, 2),
        (JAN_2, 1, 1, 1, 2, None, None, None),
        (JAN_5, 1, 1, 2, 100, 100, 1, 4),
        (FEB_1, 1, 1, 1, 2, 0, 0, 0),
        (JAN_5, 2, 2, 1, 2, 41, 20.5, 2),
        (JUNE, 2, 2, 7, 3, 10, Decimal("3.34"), 1),
    ],
    "show_profitability": [
        (1, 1, 4, 106, 5, 30 - 10 + 65 + 25, 20 - 100, 1),
        (3, 1, 0, 0, 0, 0, 0, 2),
        (4, 1, 0, 0, 0, 0, 0, 3),
        (2, 2, 2, 5, 0, 39 + 7, -51, 1),
    ],
    "theater_settlement": [(2015, 1, 2, 2, 41, 100, -59), (2022, 2, 7, 1, 0, 10, -10)],
    "top_shows_by_ticket_pairs": [(1, 1, "Dusk", "Owls", 4 * 5), (2, 2, None, None, 1)],
    "top_shows_by_seats_sold": [(1, 1, 1, "Dusk", "Owls", 5), (2, 2, 2, None, None, 1)],
    "advance_sales_curve": [
        (1, 16, 1, 1, 0.25),
        (1, 0, 2, 3, 0.75),
        (1, -1, 1, 4, 1.0),
        (2, 0, 1, 1, 1.0),
    ],
    "approx_lead_percentiles": [
        (1, 4, 0, 16, 16),
        (2, 1, 0, 0, 0),
        (None, 5, 0, 16, 16),
    ],
    "audience_retention": [
        (1, 2015, 2015, 2, 3, 60, 1.0),
        (1, 2015, 2016, 1, 1, 25, 0.5),
        (2, 2015, 2015, 1, 1, 25, 1.0),
    ],
    # Tickets 1 and 2 are paid on the show date. Ties break by ID, so 1 is priced at 0% occupancy and 2 at 50%.
    "discount_cost": [
        (1, JAN_1, 3, 60, 12.5 + 8 + 25, 14.5),
        (1, FEB_1, 1, 25, 25, 0),
        (2, JAN_1, 1, 25, 12.5, 12.5),
    ],
    "price_quotes": [
        (JUNE, 2, 2, 7, 3, 151, 0, status, fare, 1, fare)
        for status, fare in [
            ("normal", 25),
            ("elderly", 20),
            ("student", 15),
            ("unemployed", 15),
            ("child", 10),
        ]
    ],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("worked"), **SOURCE_ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, network, name):
    assert bag(QUERIES[name](spark, network)) == bag(EXPECTED[name])


def test_top_shows_breaks_ties_by_lowest_show_id(spark, network):
    top_shows_df = QUERIES["top_shows_by_seats_sold"](
        spark, network, start=date(2015, 1, 2), end=date(2015, 1, 5), k=1
    )
    assert bag(top_shows_df) == bag([(1, 1, 1, "Dusk", "Owls", 1)])


def test_rebooking_searches_beyond_one_year_of_alternating_hall_and_show_conflicts(
    spark, tmp_path
):
    booked_dates = [date(1969, 6, 1) + timedelta(days=n) for n in range(500)]
    schedule = [(day, 1 + n % 2, 1, 2 - n % 2, 9) for n, day in enumerate(booked_dates)]
    requests = [(1, None, "02-06-1969", 1, 1, 1, 9, 0, 0, 0, 0)]
    reference_data = {"theater_hall": [(1, "Mill", 9)], "shows": [(1, "Dusk", 1)]}
    source = write_source(
        tmp_path, representation=schedule, booking_feed=requests, **reference_data
    )
    assert bag(QUERIES["rebooking_offers"](spark, source)) == bag(
        [(1, "hall_taken", "1969-06-02", "1970-10-14", 499)]
    )
