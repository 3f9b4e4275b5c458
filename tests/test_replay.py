"""Tests for the yearly replay: event-time ordering, month-end state and restarts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stagebook import Books
from stagebook.accounting import queries as accounting
from stagebook.plans import budgets, intake, queries
from stagebook.rules import queries as rules
from stagebook.sources.schemas import TICKET_SHOW
from tests.support import (
    assert_matches_sql,
    bag,
    get_reference_sql,
    stopping_at_commit,
    write_source,
)
from tests.test_jobs import assert_dates_table_complete, contents


def make_sale(seq, ticket_id, sold_on, day="2022-07-10"):
    return (
        seq,
        sold_on and f"{sold_on} 12:00",
        day,
        ticket_id,
        None,
        25,
        1,
        1,
        1,
        30,
        1,
        None,
    )


def make_request(seq, booked_on, show):
    return (
        seq,
        booked_on and f"{booked_on} 12:00",
        "01-03-2023",
        show,
        1,
        1,
        30,
        0,
        -show,
        0,
        0,
    )


@pytest.fixture(scope="module")
def late_rows(tmp_path_factory):
    """Write source data whose feeds arrive out of event-time order."""
    return write_source(
        tmp_path_factory.mktemp("late"),
        theater_hall=[(1, "Mill", 30)],
        theater_company=[(1, "Owls", 30, 0, "2021-12-01")],
        shows=[(1, "Dusk", 1), (2, "Dawn", 1), (3, "Noon", 1)],
        theater_customer=[(1, None, 30, "normal")],
        donators=[(1,), (2,)],
        donation=[(1, 1, 100, 3)],
        ticket_show=[("2022-07-10", 9, 25, 1, 1, 1, 30)],
        payment_date=[("2022-07-10", 9, 25, 1, 1)],
        donation_feed=[(1, "2022-11-30 12:00", 2, 1, 1000, 5)],
        booking_feed=[
            make_request(1, None, 3),
            make_request(2, "2022-09-01", 1),
            make_request(3, "2022-02-01", 2),
        ],
        ticket_feed=[
            make_sale(1, 5, "2023-01-01"),
            make_sale(2, 1, "2022-07-10"),
            make_sale(3, 2, "2022-08-02"),
            make_sale(4, 1, "2022-03-01"),
            make_sale(5, 3, "2021-06-01", day="2022-01-20"),
            make_sale(6, 4, None),
        ],
    )


def assert_prices_are_current(spark, target):
    seats_df = Books(spark, target).read(TICKET_SHOW)
    assert bag(seats_df.dropna()) == bag(
        rules.dynamic_price(spark, target).select(*seats_df.columns)
    )


def test_month_end_state_is_independent_of_step_size(spark, late_rows, tmp_path):
    february_states, final_states = [], []
    for step in (1, 6, 12):
        target = str(tmp_path / str(step))
        with stopping_at_commit(3):
            queries.replay_all_rules(
                spark, late_rows, target=target, months_per_step=step
            )
        february_states.append(contents(spark, target))
        result_df = queries.replay_all_rules(
            spark, late_rows, target=target, months_per_step=step
        )
        final_states.append(contents(spark, target))
    assert (
        february_states[0] == february_states[1] == february_states[2]
        and final_states[0] == final_states[1] == final_states[2]
    )

    # The existing seat ranks first for its performance date until the earlier March sale is replayed.
    assert {seat[1]: seat[-1] for seat in february_states[0]["ticket_show"]} == {
        3: 25,
        9: 12.5,
    }
    assert {seat[1]: seat[-1] for seat in final_states[0]["ticket_show"]} == {
        1: 25,
        2: 25,
        3: 25,
        9: 17.5,
    }
    assert [company[3] for company in february_states[0]["theater_company"]] == [
        300 + 25 - 2
    ]
    assert (
        1,
        "2022-08-01",
        "late_box_office",
        25,
        "2022-07|2022-08",
        1,
    ) in final_states[0]["journal"]
    assert bag(result_df) == bag([(1, 1, -2, 2300, 100, 2398, "2023-03-01")])

    books = Books(spark, target)
    assert dict(row[:2] for row in intake.booking_verdicts(books).collect()) == {
        1: "hall_taken",
        2: "hall_taken",
        3: "accepted",
    }
    expected_verdicts = {
        2: "duplicate_ticket",
        3: "accepted",
        4: "accepted",
        5: "accepted",
        6: "missing_value",
    }
    assert (
        dict(row[:2] for row in intake.sale_verdicts(books).collect())
        == expected_verdicts
    )
    next_year_df = queries.replay_all_rules(spark, late_rows, target=target, year=2023)
    assert bag(next_year_df) == bag([(1, 1, -2, 5300, 125, 5423, "2023-03-30")])


def test_interrupted_replay_resumes_with_current_prices_and_budgets(
    spark, sample_dir, tmp_path
):
    target = str(tmp_path)
    with stopping_at_commit(5):
        queries.replay_all_rules(spark, sample_dir, target=target)
    assert budgets.get_close_watermark(Books(spark, target)) == date(2022, 5, 1)
    assert_prices_are_current(spark, target)
    result_df = queries.replay_all_rules(spark, sample_dir, target=target)
    assert bag(queries.replay_all_rules(spark, sample_dir, target=target)) == bag(
        result_df
    )
    assert_matches_sql(
        result_df, sample_dir, get_reference_sql(queries.replay_all_rules)
    )
    assert_prices_are_current(spark, target)
    books = Books(spark, target)
    assert_dates_table_complete(books)

    # The ledger counts every donation once, whereas budgets include the instalments of accepted donations.
    ledger_df = (
        accounting.budget_ledger(spark, target)
        .groupBy("id_theater")
        .agg(F.max_by("balance", "dat").alias("last"))
    )
    donations_df = books.tables.donation.groupBy("id_theater").agg(
        F.sum("price_donation").alias("gifts")
    )
    joined_rows = (
        result_df.join(ledger_df, "id_theater")
        .join(donations_df, "id_theater", "left")
        .collect()
    )
    assert joined_rows and all(
        row.budget - row.donated == row.last - (row.gifts or 0) for row in joined_rows
    )


def test_rejects_out_of_range_months_per_step(spark, empty_dir):
    with pytest.raises(ValueError):
        queries.replay_all_rules(spark, empty_dir, months_per_step=0)
