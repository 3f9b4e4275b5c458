"""Tests for booking, sales and pricing rules on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stagebook import Tables, open_tables
from stagebook.functions.fares import Discounts
from stagebook.rules import bookings, pricing, queries, sales
from tests.support import bag, write_source

HALLS = [(1, "Mill", 10), (2, "Barn", 10)]
SHOWS = [(1, "Dusk", 1), (2, "Dawn", 1)]


def make_request(seq, hall, show, day="01-06-2022", capacity=10, fees=-1):
    return (seq, None, day, show, 1, hall, capacity, -1, fees, 1, -1)


def collect_verdicts(validated_df):
    return [
        (row.verdict, row.error_code) for row in validated_df.orderBy("seq").collect()
    ]


def validate_requests(spark, source_dir, requests, schedule=()):
    source = write_source(
        source_dir,
        theater_hall=HALLS,
        shows=SHOWS,
        booking_feed=requests,
        representation=schedule,
    )
    tables = open_tables(spark, source)
    return collect_verdicts(bookings.judge_requests(tables, tables.booking_feed))


def test_rejected_request_does_not_reserve_slot(spark, tmp_path):
    requests = [
        make_request(1, hall=1, show=1),
        make_request(2, hall=2, show=1),
        make_request(3, hall=2, show=2),
    ]
    retry_request = make_request(4, hall=2, show=1)
    assert validate_requests(
        spark, tmp_path, [retry_request, *requests, requests[0]]
    ) == [
        ("accepted", None),
        ("show_taken", -20002),
        ("accepted", None),
        ("hall_taken", -20001),
    ]


def test_request_validation_returns_first_matching_verdict(spark, tmp_path):
    requests = [
        make_request(1, hall=9, show=9, day="soon", fees=None),
        make_request(2, hall=9, show=9, day="soon"),
        make_request(3, hall=9, show=9),
        make_request(4, hall=9, show=1),
        make_request(5, hall=1, show=1, capacity=11),
        make_request(6, hall=1, show=1),
        make_request(7, hall=2, show=1),
    ]
    assert validate_requests(
        spark, tmp_path, requests, schedule=[("2022-06-01", 1, 1, 1, 99)]
    ) == [
        ("missing_value", None),
        ("bad_date", None),
        ("unknown_show", -20002),
        ("unknown_hall", -20003),
        ("wrong_capacity", None),
        ("hall_taken", -20001),
        ("show_taken", -20002),
    ]


def test_date_parsing_requires_exact_format_and_valid_gregorian_date(spark, tmp_path):
    # The invalid date strings are synthetic test data.
    expected_states = {
        "29-02-2024": "ok",
        "10-10-1582": "ok",
        "01-01-0001": "ok",
        "29-02-2023": "impossible",
        "29-02-1500": "impossible",
        "01-13-2022": "impossible",
        "01-01-0000": "impossible",
        "": "malformed",
        "1-1-2022": "malformed",
        "01-01-2022\n": "malformed",
        " 01-01-2022": "malformed",
        "０１-01-2022": "malformed",
        None: "missing",
    }
    source = write_source(
        tmp_path,
        booking_feed=[(seq, None, text) for seq, text in enumerate(expected_states)],
    )
    rows = queries.parse_booking_dates(spark, source).collect()
    assert {row.dat_text: row.state for row in rows} == expected_states
    assert {row.dat for row in rows} == {
        date(2024, 2, 29),
        date(1582, 10, 10),
        date(1, 1, 1),
        None,
    }


def test_normalize_cost_signs_is_idempotent(spark, messy_dir):
    first_pass_df = queries.normalize_cost_signs(spark, messy_dir)
    second_pass_df = bookings.normalize_cost_signs(first_pass_df)
    assert not first_pass_df.where("changed").isEmpty()
    assert second_pass_df.where("changed").isEmpty()
    assert bag(second_pass_df.drop("changed")) == bag(first_pass_df.drop("changed"))


def test_fare_lookup_is_case_insensitive_whitespace_sensitive_and_configurable(
    spark, tmp_path
):
    status_prices = [
        ("CHILD", 10),
        ("child", 25),
        ("vip", 25),
        (None, 99),
        ("child ", 10),
    ]
    tickets = [
        (n, None, price, 1, 1, 1, status)
        for n, (status, price) in enumerate(status_prices)
    ]
    source = write_source(tmp_path, tickets=tickets)
    violations_df = queries.tariff_violations(spark, source)
    assert bag(violations_df.select("id_ticket", "expected_price")) == bag(
        [(1, 10), (2, None), (4, None)]
    )
    custom_fares = {"child": Decimal("10.00"), "vip": Decimal("25")}
    violations_df = sales.tariff_violations(
        open_tables(spark, source).tickets, custom_fares
    )
    assert bag(violations_df.select("id_ticket")) == bag([(1,), (4,)])


def test_sale_validation_returns_first_matching_verdict(spark, tmp_path):
    valid_sale = {
        "sold_at": "2022-05-01 10:00",
        "dat": "2022-06-01",
        "id_ticket": 1,
        "price_ticket": 10,
        "id_show": 1,
    }
    valid_sale |= {
        "id_theater_company": 1,
        "id_theater_hall": 1,
        "hall_capacity": 10,
        "id_customer": 1,
    }
    valid_sale |= {"status_customer": "child"}
    cases = [
        ({"sold_at": None}, "missing_value", None),
        ({"label_ticket": "x" * 51}, "too_long", None),
        ({"id_customer": 9, "status_customer": None}, "unknown_customer", -20000),
        ({"price_ticket": 25}, "wrong_fare", -20007),
        ({"status_customer": "Child"}, "unknown_status", None),
        ({"id_show": 9}, "unknown_show", None),
        ({"hall_capacity": 11}, "unknown_hall", None),
        ({"id_ticket": 7}, "duplicate_ticket", None),
        ({}, "accepted", None),
        ({"id_theater_hall": 2}, "duplicate_ticket", None),
        ({"price_ticket": 3, "status_customer": None}, "accepted", None),
    ]
    source = write_source(
        tmp_path,
        theater_hall=HALLS,
        shows=SHOWS,
        theater_customer=[(1, None, None, "child")],
        tickets=[(7, None, 10, 1, 1, 1)],
        ticket_feed=[
            valid_sale | overrides | {"seq": seq}
            for seq, (overrides, _, _) in enumerate(cases)
        ],
    )
    tables = open_tables(spark, source)
    assert collect_verdicts(sales.judge_sales(tables, tables.ticket_feed)) == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    ("lead_days", "sold_before", "price"),
    [
        (0, 2, 10),
        (0, 3, 14),
        (0, 49, 14),
        (0, 50, 16),
        (15, 0, 16),
        (16, 0, 20),
        (-1, 0, 20),
    ],
)
def test_discount_tiers(spark, lead_days, sold_before, price):
    sale_df = spark.sql(
        "SELECT 20.00 AS price_ticket, 100 AS hall_capacity, :lead AS lead_days, :sold AS sold_before",
        {"lead": lead_days, "sold": sold_before},
    )
    assert pricing.with_discount(sale_df).first().price_paid == price


def test_dynamic_price_orders_seats_by_first_payment_and_excludes_unpaid(
    spark, tmp_path
):
    show_date = date(2020, 5, 20)
    ticket_lead_days = [(2, 0), (3, 0), (4, 0), (4, 20)]
    source = write_source(
        tmp_path,
        ticket_show=[
            (show_date, ticket_id, "0.05", 1, 1, 1, 4) for ticket_id in (1, 2, 3, 4)
        ],
        payment_date=[
            (show_date - timedelta(days), ticket_id, "0.05", 1, 1)
            for ticket_id, days in ticket_lead_days
        ],
    )
    columns = ["id_ticket", "sold_before", "price_paid"]
    expected = [
        (4, 0, Decimal("0.05")),
        (2, 1, Decimal("0.04")),
        (3, 2, Decimal("0.04")),
    ]
    assert bag(queries.dynamic_price(spark, source).select(*columns)) == bag(expected)
    tables = open_tables(spark, source)
    discounted_df = pricing.dynamic_price(
        tables.ticket_show, tables.payment_date, Discounts(30, Decimal("0.20"))
    )
    assert discounted_df.where("id_ticket = 4").first().price_paid == Decimal("0.01")


def test_rules_accept_in_memory_dataframes(spark):
    tables = Tables.of(
        shows=spark.sql("SELECT 1L AS id_show, 'Dusk' AS label_show, 1L AS id_theater")
    )
    requests_df = spark.sql(
        "SELECT * FROM VALUES (1L, 1L), (1L, 2L), (NULL, 1L) AS t(id_show, id_theater_company)"
    )
    expected = [(1, 2, "unknown_show", -20002), (None, 1, "unknown_show", -20002)]
    assert bag(bookings.unknown_shows(tables, requests_df)) == bag(expected)
