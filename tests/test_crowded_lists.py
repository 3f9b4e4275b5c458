"""Skew handling when all customers share the same list of candidate shows."""

from pyspark.sql import functions as F

from stagebook.models import recommendations


def test_skewed_page_join_spreads_across_partitions_and_returns_all_rows(
    spark, as_if_huge
):
    page_exprs = ["false AS by_hall", "0 AS list_id", "1 AS page"]
    customers_df = spark.range(600).selectExpr("id AS id_customer", *page_exprs)
    joined_df = recommendations._join_customers_to_pages(
        customers_df, spark.range(5).selectExpr("id AS id_show", *page_exprs)
    )
    rows = joined_df.select("id_customer", "id_show", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (customer, show) for customer in range(600) for show in range(5)
    ]
    partition_ids = [row[2] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3
