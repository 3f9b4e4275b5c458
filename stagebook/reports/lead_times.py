"""Lead times between seat purchase and performance.

Lead times are whole days, so a company's seats aggregate to a histogram whose size is bounded by the
date range. The window functions run over that histogram, however many seats the company sold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagebook.operators.seats import paid_seats
from stagebook.sources.tables import Tables

_PRODUCER = "id_theater_company"


def advance_sales_curve(tables: Tables) -> DataFrame:
    """Return the seats sold per producer and lead time, with the cumulative count and share."""
    histogram = (
        paid_seats(tables.ticket_show, tables.payment_date)
        .groupBy(_PRODUCER, "lead_days")
        .agg(F.count("*").alias("seats"))
    )
    curve = _with_cumulative_seats(histogram, F.desc("lead_days"))
    return curve.withColumn(
        "share_so_far", F.col("seats_so_far") / F.col("all_seats")
    ).drop("all_seats")


def lead_percentiles(
    tables: Tables, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute lead time percentiles per producer, plus a network-wide row with a null producer.

    The histogram is no larger than a quantile sketch would be, and its percentiles are exact.
    """
    histogram = (
        paid_seats(tables.ticket_show, tables.payment_date)
        .groupingSets([[_PRODUCER, "lead_days"], ["lead_days"]], _PRODUCER, "lead_days")
        .agg(F.count("*").alias("seats"))
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("seats_so_far") * 100 >= F.col("all_seats") * percent
        return F.min(F.when(meets_threshold, F.col("lead_days"))).alias(f"p{percent}")

    return (
        _with_cumulative_seats(histogram, F.asc("lead_days"))
        .groupBy(_PRODUCER)
        .agg(F.sum("seats").alias("seats"), *map(percentile, percents))
    )


def _with_cumulative_seats(histogram: DataFrame, order_by: Column) -> DataFrame:
    producer_window = Window.partitionBy(_PRODUCER).orderBy(order_by)
    cumulative_window = producer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = producer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "seats_so_far": F.sum("seats").over(cumulative_window),
            "all_seats": F.sum("seats").over(total_window),
        }
    )
