"""Tests for validating sales against tables that are too large to broadcast."""

from stagebook import open_tables
from stagebook.rules import sales
from stagebook.session import temporary_settings
from tests.test_scale import get_physical_plan


def test_full_sale_rows_are_shuffled_only_for_deduplication(spark, sample_dir):
    tables = open_tables(spark, sample_dir)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        assert (
            get_physical_plan(sales._precheck_sales(tables, tables.ticket_feed)).count(
                "Exchange hashpartitioning"
            )
            == 1
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(
            sales.judge_sales(tables, tables.ticket_feed)
        )
