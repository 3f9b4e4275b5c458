"""Running balances and solvency reports for each theatre.

Only companies with a known opening budget and date have a balance. Entries are aggregated per theatre
and day before any window function runs, so window partition size is bounded by the number of days,
regardless of how many performances or seats a theatre has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stagebook.accounting import postings
from stagebook.functions.amounts import total
from stagebook.functions.fares import FULL_FARE
from stagebook.operators.joins import union_all
from stagebook.sources.schemas import TOTAL
from stagebook.sources.tables import Tables


def budget_ledger(
    tables: Tables, box_office: bool = True, recurring_gifts: bool = False
) -> DataFrame:
    """Return each theatre's net change and closing balance for every day with a posting."""
    return _daily_balances(tables, _entries(tables, box_office, recurring_gifts))


def first_overdraft_date(tables: Tables) -> DataFrame:
    """Return the first date on which each theatre's closing balance is negative, excluding ticket revenue."""
    ledger = budget_ledger(tables, box_office=False)
    return _get_earliest_balance(ledger.where(F.col("balance") < 0), "first_red_date")


def permanent_overdraft_date(tables: Tables, expected_revenue: Decimal) -> DataFrame:
    """Return the date from which each theatre stays overdrawn, excluding ticket revenue.

    ``expected_revenue`` is added as a lump sum for the overdraft check, but is not part of the returned balance.
    """
    is_solvent = F.col("balance") + F.lit(expected_revenue) >= 0
    full_window = _theater_window("dat").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ledger = budget_ledger(tables, box_office=False)
    with_last_solvent = ledger.withColumn(
        "last_afloat", F.max(F.when(is_solvent, F.col("dat"))).over(full_window)
    )
    overdrawn = with_last_solvent.where(
        F.isnull("last_afloat") | (F.col("dat") > F.col("last_afloat"))
    )
    return _get_earliest_balance(overdrawn, "permanent_red_date")


def tickets_to_break_even(tables: Tables, price: Decimal = FULL_FARE) -> DataFrame:
    """Count the tickets needed to cover the largest deficit of each theatre overdrawn without ticket revenue.

    ``enough`` indicates whether selling out its hall at ``price`` would raise that amount in time.
    """
    in_own_hall = F.col("kind").isin(postings.HOME, postings.HOST)
    seats = F.sum(F.when(in_own_hall, F.col("hall_capacity")).otherwise(0)).alias(
        "seats"
    )
    ledger = _daily_balances(tables, _entries(tables, box_office=False), seats)
    sold_out_balance = F.col("balance") + F.sum("seats").over(
        _cumulative_window("dat")
    ) * F.lit(price)
    return (
        ledger.withColumn("covered", sold_out_balance >= 0)
        .groupBy("id_theater")
        .agg(
            (-F.min("balance")).alias("deepest_deficit"),
            F.bool_and("covered").alias("enough"),
        )
        .where(F.col("deepest_deficit") > 0)
        .select(
            "id_theater",
            "deepest_deficit",
            F.ceil(F.col("deepest_deficit") / F.lit(price))
            .cast("bigint")
            .alias("tickets_needed"),
            "enough",
        )
    )


def theater_yearly_statement(tables: Tables) -> DataFrame:
    """Return each theatre's yearly totals by category, with the closing balance. Payments are negative."""
    kind = F.col("kind")
    amount = F.col("amount")
    visit_price = F.col("visit_price")
    categories = {
        "opening": F.when(kind == postings.OPENING, amount),
        "donations": F.when(kind == postings.DONATION, amount),
        "box_office": F.when(kind == postings.BOX_OFFICE, amount),
        "show_costs": F.when(
            kind.isin(postings.HOME, postings.PRODUCER), amount - visit_price
        ),
        "touring_income": F.when(kind == postings.PRODUCER, visit_price),
        "hosting_costs": F.when(kind == postings.HOST, visit_price),
    }
    yearly = (
        _entries(tables)
        .groupBy("id_theater", F.year("dat").alias("year"))
        .agg(
            *(total(expr).alias(name) for name, expr in categories.items()),
            total(amount).alias("result"),
        )
    )
    closing_balance = F.sum("result").over(_cumulative_window("year")).cast(TOTAL)
    return (
        _filter_opened_companies(tables, yearly)
        .withColumn("closing_balance", closing_balance)
        .drop("result")
    )


def _entries(
    tables: Tables, box_office: bool = True, recurring_gifts: bool = False
) -> DataFrame:
    """Return the ledger entries of all theatres. Performance entries also have visit_price and hall_capacity."""
    companies = postings.with_opening_balance(tables.theater_company)
    other_entries = [
        postings.opening_postings(companies),
        postings.donation_postings(tables.donation, companies, recurring_gifts).select(
            *postings.POSTING_COLUMNS
        ),
    ]
    if box_office:
        other_entries.append(postings.seat_entries(tables.ticket_show))
    return postings.performance_entries(tables.representation).unionByName(
        union_all(other_entries), allowMissingColumns=True
    )


def _filter_opened_companies(tables: Tables, totals: DataFrame) -> DataFrame:
    """Keep the totals of companies with an opening balance.

    Filtering after aggregation joins fewer rows and lets the windows reuse the join's partitioning.
    """
    return postings.filter_by_companies(
        totals, postings.with_opening_balance(tables.theater_company)
    )


def _daily_balances(
    tables: Tables, entries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    daily = entries.groupBy("id_theater", "dat").agg(
        total("amount").alias("net_change"), *extra_aggs
    )
    balance = F.sum("net_change").over(_cumulative_window("dat")).cast(TOTAL)
    return _filter_opened_companies(tables, daily).withColumn("balance", balance)


def _get_earliest_balance(ledger: DataFrame, date_alias: str) -> DataFrame:
    return ledger.groupBy("id_theater").agg(
        F.min("dat").alias(date_alias), F.min_by("balance", "dat").alias("balance")
    )


def _theater_window(order_col: str) -> WindowSpec:
    return Window.partitionBy("id_theater").orderBy(order_col)


def _cumulative_window(order_col: str) -> WindowSpec:
    return _theater_window(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
