"""Column expressions for a performance's four amounts and their effect on the producer and host.

Amounts are signed from the producer's perspective: travel, performers' fees and staging are negative, and
``global_price``, which the host pays for a visit, is positive. Signs in the source data are unreliable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagebook.sources.schemas import MONEY, TOTAL


def is_home_performance() -> Column:
    """Check whether the company performs in its own hall."""
    return F.col("id_theater_company") == F.col("id_theater_hall")


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum over a group, or 0 if there are no non-null amounts."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def signed_amounts() -> dict[str, Column]:
    """Normalize each amount's sign. Travel and visit fees are 0 for home performances; other nulls are preserved."""
    is_home = is_home_performance()
    signed = {
        "travel_costs_per_rep": F.when(is_home, 0).otherwise(
            -F.abs("travel_costs_per_rep")
        ),
        "com_fees_per_rep": -F.abs("com_fees_per_rep"),
        "global_price": F.when(is_home, 0).otherwise(F.abs("global_price")),
        "prod_costs": -F.abs("prod_costs"),
    }
    return {name: amount.cast(MONEY) for name, amount in signed.items()}


def booked_amounts() -> dict[str, Column]:
    """Return the amounts to post, with signs normalized and nulls replaced by 0."""
    return {name: coalesce_zero(amount) for name, amount in signed_amounts().items()}


def staging_costs() -> Column:
    """Sum the costs that apply at any venue: performers' fees and staging."""
    return F.col("com_fees_per_rep") + F.col("prod_costs")


def producer_net() -> Column:
    """Sum all four amounts to get the producer's net income before ticket revenue."""
    return F.col("global_price") + F.col("travel_costs_per_rep") + staging_costs()
