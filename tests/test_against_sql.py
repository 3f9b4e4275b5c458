"""Test that every query with an exact result matches its reference SQL, run in DuckDB."""

import pytest

from stagebook.registry import QUERIES
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Queries that use a different plan for large groups, or whose passes over the data depend on partitioning.
SIZE_DEPENDENT = [
    "tour_stops",
    "show_profitability",
    "touring_circuits",
    "dynamic_price",
    "booking_intake",
    "stream_dynamic_price",
    "stream_sell_out_alerts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_data(spark, messy_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), messy_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, get_reference_sql(QUERIES[name])
    )
