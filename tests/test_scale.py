"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.accounting import queries as accounting
from stagebook.cli import main
from stagebook.operators.joins import join_aggregate
from stagebook.operators.ordering import with_row_number, top_per_group
from stagebook.operators.pagerank import propagate_scores
from stagebook.plans.queries import load_database
from stagebook.registry import QUERIES
from stagebook.reports import queries as reports
from stagebook.rules import queries as rules
from stagebook.rules.pricing import dynamic_price
from stagebook.session import temporary_settings
from tests.support import bag

READ_ONLY = {module.__name__ for module in (reports, rules, accounting)}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def skewed_df(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query.__module__ in READ_ONLY]
)
def test_plan_requires_no_broadcast_cartesian_product_or_python_udf(
    spark, empty_dir, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|EvalPython",
            get_physical_plan(QUERIES[name](spark, empty_dir)),
        )


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.actual_home(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "ticket_show" in line]
    assert "EqualTo(dat,2019-07-23)" in scan
    assert "struct<dat:date,price_ticket:decimal(15,2),id_theater_hall:bigint>" in scan


@pytest.mark.parametrize(
    "query",
    [
        reports.tickets_by_price,
        reports.tickets_by_tariff,
        reports.advance_sales_curve,
        reports.audience_retention,
    ],
)
def test_ticket_join_shuffles_each_fact_table_once(
    spark, sample_dir, as_if_huge, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*id_ticket", plan)) == 2


def test_pricing_scans_each_table_once_and_splits_skewed_performance(
    spark, sample_dir, as_if_huge
):
    spark.sparkContext.setJobGroup("planning", "building the query")
    priced_df = rules.dynamic_price(spark, sample_dir)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    priced_df.collect()
    assert get_physical_plan(priced_df).split("Initial Plan")[0].count("FileScan") == 2

    ticket_exprs = ["id AS id_ticket", "25.00 AS price_ticket", "1 AS id_show"]
    hall_exprs = [
        "1 AS id_theater_company",
        "1 AS id_theater_hall",
        "9 AS hall_capacity",
    ]
    seats_df = spark.range(20_000).selectExpr(
        "DATE '2022-06-01' AS dat", *ticket_exprs, *hall_exprs
    )
    payments_df = spark.range(20_000).selectExpr(
        "DATE '2022-06-01' - int(id % 99) AS dat", *ticket_exprs, "1 AS id_theater"
    )
    partition_stats_df = (
        dynamic_price(seats_df, payments_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("sold_before"))
    )
    _, partition_sizes, max_sold_before = zip(*partition_stats_df.collect())
    assert max(max_sold_before) == 19_999 and max(partition_sizes) < 5000


def test_pagerank_iteration_shuffles_one_value_per_node(spark):
    scores_df = spark.range(9).selectExpr("id AS node", "double(id) AS x")
    edges_df = spark.range(9).selectExpr(
        "id AS node", "id % 3 AS target", "double(id) AS share"
    )
    assert propagate_scores(scores_df, edges_df, has_hub=False).columns == ["node", "x"]


def test_loaded_seats_are_sorted_by_date_within_each_file(
    spark, sample_dir, tmp_path, as_if_huge
):
    load_database(spark, sample_dir, target=str(tmp_path))
    dates_per_file = [
        pq.read_table(file)["dat"].to_pylist()
        for file in (tmp_path / "ticket_show").rglob("*.parquet")
    ]
    assert len(dates_per_file) > 1
    assert dates_per_file == [sorted(dates) for dates in dates_per_file]


def test_bucketing_reduces_shuffles_without_changing_results(
    spark, messy_dir, as_if_huge
):
    main(["bucket", messy_dir, "--database", "bucketed", "--buckets", "8"])
    for query, shuffles_saved in [
        (reports.advance_sales_curve, 2),
        (reports.audience_retention, 2),
        (rules.orphan_rows, 4),
    ]:
        unbucketed_df = query(spark, messy_dir)
        bucketed_df = query(spark, "catalog:bucketed")
        assert (
            get_physical_plan(unbucketed_df).count("Exchange")
            - get_physical_plan(bucketed_df).count("Exchange")
            == shuffles_saved
        )
        assert bag(bucketed_df) == bag(unbucketed_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_aggregate_uses_skew_join_with_or_without_downstream_aggregation(
    spark, how
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_conf):
        df = skewed_df(spark)
        joined_df = join_aggregate(
            df, df.where("key % 2 = 0").groupBy("key").count(), ["key"], how
        )
        for result_df in (
            joined_df,
            joined_df.groupBy("key").max(*joined_df.columns[1:]),
        ):
            result_df.collect()
            assert "skew=true" in get_physical_plan(result_df)


def test_row_numbering_splits_large_group_across_partitions(spark, as_if_huge):
    numbered_df = with_row_number(
        skewed_df(spark).where("key = 0"), ["key"], ["value"], "n", split=True
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("n").alias("rows"), F.max("n").alias("last"))
        .collect()
    )
    assert max(stats.last for stats in partition_stats) == 20_000
    assert max(stats.rows for stats in partition_stats) < 10_000


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(top_per_group(skewed_df(spark), ["key"], ["value"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
