"""Simulate default contagion when insolvent hosts stop paying for visiting shows."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.functions.amounts import is_home_performance, coalesce_zero, total
from stagebook.operators.joins import union_all
from stagebook.sources.folders import materialize, create_scratch_folder
from stagebook.sources.schemas import TOTAL
from stagebook.sources.tables import Tables


def default_cascade(tables: Tables) -> DataFrame:
    """Return each defaulting company with the round it defaults in, its own balance and its lost fees.

    Companies with a negative overall balance default in round 0. In later rounds, a company defaults
    if its balance doesn't cover its receivables from defaulted hosts. Each round only processes the
    debts of hosts that defaulted in the previous round, and iteration stops when there are no new
    defaults. Debts are sorted by host, and each round writes only the companies whose loss it updates.
    """
    at_risk = materialize(
        _get_at_risk_companies(tables).select("id_theater", "balance")
    )
    debts = materialize(
        _aggregate_intercompany_debts(
            tables.representation, at_risk
        ).sortWithinPartitions("host")
    )
    updates = at_risk.where(F.col("balance") < 0).select(
        "id_theater",
        F.lit(0).alias("failed_round"),
        "balance",
        F.lit(0).cast(TOTAL).alias("lost"),
    )
    state_dir = create_scratch_folder(at_risk.sparkSession)
    reader = at_risk.sparkSession.read.schema(updates.schema).option(
        "recursiveFileLookup", True
    )
    for round_number in count():
        updates.sortWithinPartitions("id_theater").write.parquet(
            f"{state_dir}/{round_number}"
        )
        history = reader.parquet(state_dir)
        new_defaults = history.where(F.col("failed_round") == round_number)
        min_id, max_id = new_defaults.agg(
            F.min("id_theater"), F.max("id_theater")
        ).first()
        if min_id is None:
            return (
                _get_latest_state(history.withColumn("owed", F.lit(0)))
                .where(F.isnotnull("failed_round"))
                .drop("is_hit")
            )
        hosts = new_defaults.select(F.col("id_theater").alias("host"))
        unpaid = debts.where(F.col("host").between(min_id, max_id)).join(
            hosts, "host", "left_semi"
        )
        affected = (
            _get_latest_state(history.unionByName(unpaid, allowMissingColumns=True))
            .where("is_hit")
            .drop("is_hit")
        )
        default_round = F.when(F.col("balance") < F.col("lost"), round_number + 1)
        updates = affected.withColumn(
            "failed_round", F.coalesce("failed_round", default_round)
        )


def _get_latest_state(history: DataFrame) -> DataFrame:
    """Return each company's latest state, adding any new ``owed`` amounts to its loss."""
    return history.groupBy("id_theater").agg(
        F.min("failed_round").alias("failed_round"),
        F.min("balance").alias("balance"),
        (coalesce_zero(F.max("lost")) + total("owed")).cast(TOTAL).alias("lost"),
        (F.count("owed") > 0).alias("is_hit"),
    )


def _aggregate_intercompany_debts(
    performances: DataFrame, companies: DataFrame
) -> DataFrame:
    """Sum the fees ``owed`` per ``host`` and producer, both in ``companies``, and attach the producer's balance."""
    return (
        performances.where(~is_home_performance())
        .groupBy(
            F.col("id_theater_hall").alias("host"),
            F.col("id_theater_company").alias("id_theater"),
        )
        .agg(total(F.abs("global_price")).alias("owed"))
        .join(companies, "id_theater")
        .join(companies.select(F.col("id_theater").alias("host")), "host", "left_semi")
    )


def _get_at_risk_companies(tables: Tables) -> DataFrame:
    """Return the balances of companies that would be overdrawn if no host paid. No other company can default."""
    donations = tables.donation.select(
        "id_theater", F.col("price_donation").alias("amount")
    )
    income = union_all(
        [
            donations,
            postings.seat_entries(tables.ticket_show).select("id_theater", "amount"),
        ]
    )
    performance_amounts = postings.performance_entries(tables.representation).select(
        "id_theater", "amount", F.greatest("visit_price", F.lit(0)).alias("receivable")
    )
    totals = (
        performance_amounts.unionByName(income, allowMissingColumns=True)
        .groupBy("id_theater")
        .agg(total("amount").alias("change"), total("receivable").alias("receivable"))
    )
    return (
        postings.restore_opening_state(tables.theater_company)
        .join(totals, "id_theater", "left")
        .withColumn("balance", (F.col("budget") + coalesce_zero("change")).cast(TOTAL))
        .where(F.col("balance") < coalesce_zero("receivable"))
    )
