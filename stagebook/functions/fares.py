"""Ticket list prices and last-minute discounts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagebook.sources.schemas import MONEY

# List price of a ticket for each customer status.
FARES = {"normal": 25, "elderly": 20, "student": 15, "unemployed": 15, "child": 10}
FULL_FARE = Decimal(FARES["normal"])

Fares = Mapping[str, int | Decimal]


def get_fare(status: Column, fares: Fares = FARES) -> Column:
    """Look up the list price for a customer status (case-insensitive), returning null for an unknown status."""
    fare_map = F.create_map(*(F.lit(value) for pair in fares.items() for value in pair))
    return F.try_element_at(fare_map, F.lower(status)).cast(MONEY)


def is_wrong_fare(status: Column, price: Column, fares: Fares = FARES) -> Column:
    """Check whether the price differs from the fare for the status. Any price is valid if the status is null."""
    return status.isNotNull() & ~price.eqNullSafe(get_fare(status, fares))


@dataclass(frozen=True)
class Discounts:
    """Last-minute discount rules, expressed as multipliers of the list price.

    The price drops in the last ``late_days`` before a performance. Same-day tickets are discounted
    further while the share of seats sold is below ``slow_fill`` or ``empty_fill``.
    """

    late_days: int = 15
    late_factor: Decimal = Decimal("0.80")
    slow_fill: Decimal = Decimal("0.50")
    slow_factor: Decimal = Decimal("0.70")
    empty_fill: Decimal = Decimal("0.03")
    empty_factor: Decimal = Decimal("0.50")

    def factor(
        self, lead_days: Column, sold_before: Column, capacity: Column
    ) -> Column:
        is_same_day = lead_days == 0
        return (
            F.when(
                is_same_day & (sold_before < capacity * F.lit(self.empty_fill)),
                F.lit(self.empty_factor),
            )
            .when(
                is_same_day & (sold_before < capacity * F.lit(self.slow_fill)),
                F.lit(self.slow_factor),
            )
            .when(lead_days.between(0, self.late_days), F.lit(self.late_factor))
            .otherwise(1)
            .cast("decimal(3,2)")
        )


STANDARD_DISCOUNTS = Discounts()
