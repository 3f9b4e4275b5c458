"""Test postings and ledgers with worked examples and reconciliation checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagebook.accounting import queries
from tests.support import bag, write_source


def make_guest_performance(day, producer_id, host_id, price):
    return (day, 1, producer_id, host_id, 4, 0, 0, price, 0)


@pytest.fixture(scope="module")
def ups_and_downs(tmp_path_factory):
    """Write data for a company with an opening balance of 100 and daily closing balances of -50, 150, -250 and -200."""
    return write_source(
        tmp_path_factory.mktemp("ups_and_downs"),
        theater_company=[(1, "Millers", 4, 100, "2019-12-31")],
        representation=[
            make_guest_performance("2020-01-01", 2, 1, 150),
            make_guest_performance("2020-01-02", 1, 2, 200),
            make_guest_performance("2020-01-03", 2, 1, 400),
            make_guest_performance("2020-01-04", 1, 2, 50),
        ],
    )


def test_first_and_permanent_overdraft_dates(spark, ups_and_downs):
    assert bag(queries.first_red_date(spark, ups_and_downs)) == bag(
        [(1, "2020-01-01", -50)]
    )
    permanent_overdraft_df = queries.permanent_red_date(
        spark, ups_and_downs, expected_revenue=Decimal(0)
    )
    assert bag(permanent_overdraft_df) == bag([(1, "2020-01-03", -250)])
    assert queries.permanent_red_date(
        spark, ups_and_downs, expected_revenue=Decimal(200)
    ).isEmpty()


def test_tickets_to_break_even_depend_on_price(spark, ups_and_downs):
    assert bag(queries.tickets_to_break_even(spark, ups_and_downs)) == bag(
        [(1, 250, 10, False)]
    )
    assert bag(
        queries.tickets_to_break_even(spark, ups_and_downs, price=Decimal(32))
    ) == bag([(1, 250, 8, True)])


def test_recurring_donations_keep_day_of_month_clamped_to_month_end(spark, tmp_path):
    donations = [(1, 1, 10, 3), (2, 1, 1, 0), (3, 1, None, 2)]
    data_dir = write_source(
        tmp_path,
        theater_company=[(1, "Millers", 4, 5, "2020-01-31")],
        donation=donations,
    )
    installments_df = queries.donation_postings(spark, data_dir).select(
        "id_donator", "dat"
    )
    assert bag(installments_df) == bag(
        [(1, "2020-01-31"), (1, "2020-02-29"), (1, "2020-03-31"), (2, "2020-01-31")]
    )
    assert bag(queries.budget_ledger(spark, data_dir).select("balance")) == bag([(16,)])
    recurring_ledger_df = queries.budget_ledger(spark, data_dir, recurring_gifts=True)
    assert bag(recurring_ledger_df.select("balance")) == bag([(16,), (26,), (36,)])


def test_defaults_cascade_to_creditors_until_loss_is_absorbed(spark, tmp_path):
    budgets = {1: 99, 2: 99, 3: 0, 4: 0}
    data_dir = write_source(
        tmp_path,
        theater_company=[
            (theater_id, None, 4, budget) for theater_id, budget in budgets.items()
        ],
        representation=[
            make_guest_performance("2020-01-01", host_id + 1, host_id, 100)
            for host_id in (1, 2, 3)
        ],
    )
    assert bag(queries.default_cascade(spark, data_dir)) == bag(
        [(1, 0, -1, 0), (2, 1, 99, 100), (3, 2, 0, 100)]
    )


def test_latest_ledger_balance_matches_latest_yearly_closing_balance(spark, messy_dir):
    latest_balances_df = (
        queries.budget_ledger(spark, messy_dir)
        .groupBy("id_theater")
        .agg(F.max_by("balance", "dat"))
    )
    statements_by_theater = queries.theater_yearly_statement(spark, messy_dir).groupBy(
        "id_theater"
    )
    assert bag(latest_balances_df) == bag(
        statements_by_theater.agg(F.max_by("closing_balance", "year"))
    )
