"""Tests that large sales batches shuffle little historical data and yield the same rows and prices."""

from stagebook.operators import joins
from stagebook.rules.pricing import find_skewed_performances, price_seats_in_order
from tests.support import bag


def test_large_batch_prefilters_unmatched_history_within_its_key_range(
    spark, as_if_huge, monkeypatch
):
    history_df = spark.range(200_000).selectExpr(
        "id", "CAST(id % 7 AS decimal(15,2)) AS price"
    )
    batch_df = spark.range(0, 200_000, 40).selectExpr(
        "int(id) AS id", "nullif(id % 7, 0) AS price"
    )
    expected = bag((n, n % 7) for n in range(0, 200_000, 40) if n % 7)
    assert (
        bag(
            joins.semi_join_history(
                batch_df.union(batch_df), history_df, ["id", "price"]
            )
        )
        == expected
    )
    monkeypatch.setattr(joins, "keep_found", lambda df, *_: df)
    assert (
        joins.semi_join_history(batch_df, history_df, ["id", "price"]).count() < 25_000
    )


def test_chunking_only_skewed_performances_preserves_prices(spark, as_if_huge):
    ticket_exprs = [
        "id * 30000 AS id_ticket",
        "25.00 AS price_ticket",
        "if(id < 40, 0, id DIV 5) AS id_show",
    ]
    hall_exprs = [
        "1 AS id_theater_company",
        "1 AS id_theater_hall",
        "50 AS hall_capacity",
    ]
    date_exprs = [
        "DATE '2022-06-01' AS dat",
        "DATE '2022-06-01' - int(nullif(id % 4, 3)) AS paid_on",
    ]
    seats_df = spark.range(80).selectExpr(*ticket_exprs, *hall_exprs, *date_exprs)
    skewed_df = find_skewed_performances(seats_df)
    assert [row.id_show for row in skewed_df.collect()] == [0]
    assert bag(price_seats_in_order(seats_df, crowded=skewed_df)) == bag(
        price_seats_in_order(seats_df)
    )
