"""Audience reach, retention and overlap. Customers are identified by id, even if they have no customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagebook.functions.amounts import total
from stagebook.operators.labels import rename_producer_id
from stagebook.operators.seats import with_first_payment
from stagebook.operators.similarity import find_similar_sets
from stagebook.sources.schemas import TICKET_KEY
from stagebook.sources.tables import Tables

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14


def audience_retention(tables: Tables) -> DataFrame:
    """Compute yearly customer retention per producer, with cohorts defined by first-purchase year.

    A ticket is assigned to the year of its first payment. Both windows run over one row per year.
    """
    customer_years = (
        with_first_payment(rename_producer_id(tables.tickets), tables.payment_date)
        .groupBy(
            F.col("id_theater_company").alias("id_theater"),
            "id_customer",
            F.year("paid_on").alias("year"),
        )
        .agg(F.count("*").alias("n_tickets"), F.sum("price_ticket").alias("takings"))
    )
    cohort_size = F.first("customers").over(
        Window.partitionBy("id_theater", "cohort_year").orderBy("year")
    )
    return (
        customer_years.withColumn(
            "cohort_year",
            F.min("year").over(Window.partitionBy("id_theater", "id_customer")),
        )
        .groupBy("id_theater", "cohort_year", "year")
        .agg(
            F.count("*").alias("customers"),
            F.sum("n_tickets").alias("n_tickets"),
            total("takings").alias("takings"),
        )
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def approx_company_audience(tickets: DataFrame) -> DataFrame:
    """Count tickets and approximate distinct customers at the ``show``, ``company`` and ``network`` levels.

    Tickets are scanned once to build a HyperLogLog sketch per show; the higher levels merge those sketches.
    """
    level = (
        F.when(F.grouping_id() == 0, "show")
        .when(F.grouping_id() == 1, "company")
        .otherwise("network")
    )
    return (
        tickets.groupBy("id_theater", "id_show")
        .agg(
            F.count("*").alias("n_tickets"),
            F.hll_sketch_agg("id_customer", _HLL_BITS).alias("customers"),
        )
        .rollup("id_theater", "id_show")
        .agg(
            level.alias("level"),
            F.sum("n_tickets").alias("n_tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("audience"),
        )
        .select("level", "id_theater", "id_show", "n_tickets", "audience")
    )


def approx_audience_overlap(
    tables: Tables, threshold: float, min_audience: int
) -> DataFrame:
    """Find pairs of halls whose customer sets have a Jaccard similarity of at least ``threshold``.

    Callers need only an estimate, but exact counting costs no more here, so the pairs and overlaps are exact.
    """
    visits = tables.ticket_show.join(
        rename_producer_id(tables.tickets), list(TICKET_KEY)
    ).select(
        F.col("id_theater_hall").alias("set_id"), F.col("id_customer").alias("member")
    )
    pairs = find_similar_sets(visits, threshold, min_audience)
    return pairs.toDF("hall_a", "hall_b", "audience_a", "audience_b", "overlap")
