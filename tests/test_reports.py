"""Tests for reports on small datasets with hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from stagebook import open_tables
from stagebook.reports import queries
from tests.support import bag, exact_pagerank, run_sql, get_reference_sql, write_source


def make_seats(day, show, company, hall, capacity, prices):
    return [
        (day, ticket, price, show, company, hall, capacity)
        for ticket, price in enumerate(prices)
    ]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write two active companies, each with a hall, and one with no performances. Company 4 tours to hall 1 once."""
    return write_source(
        tmp_path_factory.mktemp("town"),
        theater_hall=[
            (1, "Mill", 15, "Northby"),
            (4, "Barn", 17, "Southby"),
            (5, "Shed", 9, "Southby"),
        ],
        theater_company=[
            (1, "Millers", 15, 1999, "2012-01-01"),
            (4, "Owls", 17, 2000, "2012-01-01"),
            (5, "Idlers"),
        ],
        shows=[(24, "Dusk", 4), (25, "Dawn", 4), (9, "Dawn", 1)],
        representation=[
            ("2018-06-19", 24, 4, 4, 17, 0, -601, 0, -1060),
            ("2019-07-23", 24, 4, 4, 17, 0, -615, 0, -1063),
            ("2020-03-06", 25, 4, 1, 15, -356, -814, 1568, -450),
            ("2021-11-17", 9, 1, 4, 17, -100, -200, 700, -400),
        ],
        ticket_show=make_seats("2018-06-19", 24, 4, 4, 17, [25] * 6 + [20, 20])
        + make_seats("2019-07-23", 24, 4, 4, 17, [10, 20, 15])
        + make_seats("2020-03-06", 25, 4, 1, 15, [20, 25, 20, 25]),
    )


def collect_financial_columns(df):
    return bag(
        df.select(
            [
                name
                for name in df.columns
                if name in ("income", "costs", "balance", "profitable")
            ]
        )
    )


def test_tour_cities_filters_by_company_and_inclusive_date_range(spark, town):
    result_df = queries.tour_cities(
        spark, town, start=date(2019, 7, 23), end=date(2020, 3, 6), company="Owls"
    )
    assert bag(result_df) == bag(
        [
            ("Owls", "Southby", "2019-07-23", "Dusk"),
            ("Owls", "Northby", "2020-03-06", "Dawn"),
        ]
    )


def test_sold_out_balances(spark, town):
    home_df = queries.sold_out_home(
        spark, town, show="Dusk", company="Owls", day=date(2019, 7, 23)
    )
    assert collect_financial_columns(home_df) == bag([(425, -1678, -1253, False)])
    assert collect_financial_columns(
        queries.sold_out_touring(spark, town, company="Owls")
    ) == bag([(-52, -52, False)])
    assert collect_financial_columns(
        queries.sold_out_host(spark, town, company="Owls")
    ) == bag([(375, -1568, -1193, False)])


def test_higher_ticket_price_makes_hosting_profitable(spark, town):
    result_df = queries.sold_out_host(
        spark, town, company="Millers", price=Decimal("41.50")
    )
    assert collect_financial_columns(result_df) == bag(
        [(Decimal("705.50"), -700, Decimal("5.50"), True)]
    )


def test_breaking_even_counts_as_profitable(spark, town):
    assert collect_financial_columns(
        queries.sold_out_touring(spark, town, company="Millers")
    ) == bag([(0, 0, True)])


def test_actual_balances(spark, town):
    assert collect_financial_columns(queries.actual_home(spark, town)) == bag(
        [(45, -1678, -1633, False)]
    )
    assert collect_financial_columns(queries.actual_touring(spark, town)) == bag(
        [(-52, -52, False)]
    )
    assert collect_financial_columns(queries.actual_host(spark, town)) == bag(
        [(90, -1568, -1478, False)]
    )


def test_actual_home_uses_costs_from_another_date_unlike_performance_pnl(spark, town):
    day = date(2018, 6, 19)
    assert collect_financial_columns(queries.actual_home(spark, town, day=day)) == bag(
        [(190, -1678, -1488, False)]
    )
    pnl_df = queries.performance_pnl(spark, town)
    assert collect_financial_columns(pnl_df.where(pnl_df.dat == day)) == bag(
        [(190, -1661, -1471)]
    )


def test_unsold_performances_count_only_in_hall_load_factor_all(spark, town):
    sold_only = queries.hall_load_factor(spark, town).collect()
    assert [tuple(row) for row in sold_only] == [
        (4, "Barn", Decimal("0.32")),
        (1, "Mill", Decimal("0.27")),
    ]
    expected = [(4, "Barn", 3, 1, Decimal("0.22")), (1, "Mill", 1, 0, Decimal("0.27"))]
    assert bag(queries.hall_load_factor_all(spark, town)) == bag(expected)


def test_mean_load_factor_rounds_half_up(spark, tmp_path):
    # (1/3 + 2/6 + 3/9 + 1/2) / 4 is exactly 0.375, although the first three terms have no exact decimal representation.
    sold_by_capacity = {3: 1, 6: 2, 9: 3, 2: 1}
    rows = [
        seat
        for capacity, sold in sold_by_capacity.items()
        for seat in make_seats("2020-01-01", 1, 1, 1, capacity, [25] * sold)
    ]
    source = write_source(tmp_path, theater_hall=[(1, "Mill", 3)], ticket_show=rows)
    assert bag(queries.hall_load_factor(spark, source)) == bag(
        [(1, "Mill", Decimal("0.38"))]
    )


def test_expected_revenue_is_the_budget_threshold_for_funded_theaters(spark, town):
    assert bag(queries.first_unsold_date(spark, town, theater="Owls")) == bag(
        [(4, "Owls", "2021-11-17")]
    )
    assert queries.first_unsold_date_low_budget(spark, town).isEmpty()
    assert (
        queries.first_unsold_date_low_budget(
            spark, town, expected_revenue=Decimal("2000.01")
        ).count()
        == 1
    )
    funded_df = queries.tickets_sold_if_funded(spark, town)
    assert bag(funded_df) == bag(
        [(4, "Owls", "2018-06-19", 8), (4, "Owls", "2019-07-23", 3)]
    )


def test_companies_never_home_excludes_inactive_companies(spark, town):
    assert bag(queries.companies_never_home(spark, town)) == bag([(1, "Millers")])


def test_top_shows_groups_by_title_and_breaks_ties_alphabetically(spark, town):
    result_df = queries.top_shows_by_performances(
        spark, town, end=date(2021, 12, 31), k=1
    )
    assert bag(result_df) == bag([(1, "Dawn", 2)])


def test_same_day_home_and_away_debut_appears_in_both_reports(spark, tmp_path):
    source = write_source(
        tmp_path,
        theater_company=[(1, "Millers")],
        representation=[
            ("2020-01-01", 1, 1, 1, 9),
            ("2020-01-01", 1, 1, 2, 9),
            ("2020-01-02", 1, 1, 1, 9),
        ],
    )
    for query in (queries.companies_debut_home, queries.companies_debut_away):
        assert bag(query(spark, source)) == bag([("Millers", "2020-01-01")])
    assert bag(queries.premiere_pattern(spark, source)) == bag(
        [(1, "Millers", 1, "mixed")]
    )


def test_ticket_prices_on_date_are_sorted_descending(spark, town):
    rows = queries.ticket_prices_on(spark, town, day=date(2020, 3, 6)).collect()
    assert [row.price_ticket for row in rows] == [25, 25, 20, 20]


@pytest.mark.parametrize("query", [queries.tickets_by_price, queries.tickets_by_tariff])
def test_distributions_are_sorted_descending_with_nulls_first(
    spark, messy_dir, as_if_huge, query
):
    sort_keys = [
        [(value is None, value) for value in (row[0], row[3])]
        for row in query(spark, messy_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
def test_audience_estimates_are_close_to_exact_counts(spark, request, data):
    source_dir = request.getfixturevalue(data)
    _, rows = run_sql(
        source_dir,
        get_reference_sql(queries.approx_company_audience, "exact_audiences"),
    )
    exact_counts = {row[:2]: row[2:] for row in rows}
    estimates = queries.approx_company_audience(spark, source_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        ticket_count, customer_count = exact_counts[row.id_theater, row.id_show]
        assert row.level == (
            "network"
            if row.id_theater is None
            else "company" if row.id_show is None else "show"
        )
        assert row.n_tickets == ticket_count
        assert abs(row.audience - customer_count) <= max(2, 0.03 * customer_count)


@pytest.mark.parametrize(
    ("data", "min_audience"), [("sample_dir", 20), ("messy_dir", 11)]
)
def test_audience_overlaps_match_brute_force(spark, request, data, min_audience):
    source_dir = request.getfixturevalue(data)
    _, rows = run_sql(
        source_dir, get_reference_sql(queries.approx_audience_overlap, "hall_audiences")
    )
    audiences = {
        hall: set(customers)
        for hall, customers in rows
        if len(customers) >= min_audience
    }
    expected = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a in audiences
        for b in audiences
        if a < b
    }
    actual = queries.approx_audience_overlap(
        spark, source_dir, min_audience=min_audience
    ).collect()
    assert (
        {row[:2] for row in actual}
        >= {pair for pair, overlap in expected.items() if overlap >= 0.15}
        != set()
    )
    for a, b, size_a, size_b, overlap in actual:
        assert (size_a, size_b) == (len(audiences[a]), len(audiences[b]))
        assert 0.1 <= overlap == pytest.approx(expected[a, b])


def test_touring_influence_matches_pagerank_on_host_to_producer_edges(spark, messy_dir):
    schedule = (
        open_tables(spark, messy_dir)
        .representation.select("id_theater_hall", "id_theater_company")
        .collect()
    )
    edges = [(host, producer, 1) for host, producer in schedule if host != producer]
    rows = queries.touring_influence(spark, messy_dir).collect()
    assert {row.id_theater: row.score for row in rows} == pytest.approx(
        exact_pagerank(edges), rel=1e-7
    )
    assert +Counter({row.id_theater: row.hosted for row in rows}) == Counter(
        host for host, _, _ in edges
    )
