"""Forecast the seats sold for a performance from its weekday, month, hall and show."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.models.effects import AdditiveEffects
from stagebook.operators.seats import with_sales
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import PERFORMANCE_KEY, SHOW_KEY
from stagebook.sources.tables import Tables

FACTORS = (("id_theater_hall",), ("weekday",), ("month",), SHOW_KEY)


@dataclass(frozen=True)
class AttendanceModel:
    """A hall occupancy model (``load``), with the overall occupancy rate and the mean seat price."""

    load: AdditiveEffects
    overall_load: float
    mean_price: float

    @classmethod
    def fit(cls, history: DataFrame) -> AttendanceModel:
        """Fit on ``sales_history`` output, using scheduled performances for occupancy and all sales for price."""
        seats_sold = F.col("seats_sold")
        capacity = F.col("hall_capacity")
        is_scheduled = F.col("scheduled")
        overall_occupancy, mean_price = history.agg(
            F.try_divide(
                F.sum(F.when(is_scheduled, seats_sold)),
                F.sum(F.when(is_scheduled, capacity)),
            ),
            F.try_divide(F.sum("takings").cast("double"), F.sum(seats_sold)),
        ).first()
        training_df = _with_calendar_features(
            history.where(is_scheduled & (capacity > 0))
        ).withColumn("load", _clip_to_unit_interval(seats_sold / capacity))
        return cls(
            AdditiveEffects.fit(training_df, "load", FACTORS),
            overall_occupancy or 0.0,
            mean_price or 0.0,
        )

    def predict(self, performances: DataFrame) -> DataFrame:
        """Add predicted_seats (between 0 and the hall capacity), expected_revenue and baseline_seats.

        The baseline applies the overall occupancy rate to every hall.
        """
        predicted_seats = _clip_to_unit_interval(F.col("load")) * F.greatest(
            "hall_capacity", F.lit(0)
        )
        return self.load.predict(_with_calendar_features(performances), "load").select(
            *performances.columns,
            predicted_seats.alias("predicted_seats"),
            (predicted_seats * self.mean_price).alias("expected_revenue"),
            (F.col("hall_capacity") * self.overall_load).alias("baseline_seats"),
        )


def in_training_period(cutoff: date) -> Column:
    """Return a predicate for the training period: all dates before ``cutoff``."""
    return F.col("dat") < cutoff


def in_evaluation_period(cutoff: date) -> Column:
    """Return a predicate for the evaluation period: the 12 months starting at ``cutoff``."""
    return ~in_training_period(cutoff) & (
        F.col("dat") < F.add_months(F.lit(cutoff), 12)
    )


def sales_history(tables: Tables, cutoff: date) -> DataFrame:
    """Return sales for each performance before the cutoff that was ``scheduled`` or sold seats.

    The result is materialized so that training scans the seats only once.
    """
    schedule = tables.representation.where(in_training_period(cutoff)).withColumn(
        "scheduled", F.lit(True)
    )
    return materialize(
        with_sales(
            schedule, tables.ticket_show.where(in_training_period(cutoff)), "full"
        )
    )


def attendance_forecast(tables: Tables, cutoff: date) -> DataFrame:
    """Forecast attendance for performances on or after ``cutoff``, training only on earlier data."""
    model = AttendanceModel.fit(sales_history(tables, cutoff))
    return model.predict(
        tables.representation.where(~in_training_period(cutoff)).select(
            *PERFORMANCE_KEY
        )
    )


def forecast_errors(
    tables: Tables, cutoff: date, forecast: DataFrame
) -> dict[str, float | None]:
    """Compute the model and baseline mean absolute errors, in seats, over the year starting at ``cutoff``."""
    evaluation_df = with_sales(
        forecast.where(in_evaluation_period(cutoff)),
        tables.ticket_show.where(in_evaluation_period(cutoff)),
    )
    metrics = evaluation_df.agg(
        F.count("*").alias("performances"),
        F.avg(F.abs(F.col("predicted_seats") - F.col("seats_sold"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("baseline_seats") - F.col("seats_sold"))).alias(
            "baseline_error"
        ),
    )
    return metrics.first().asDict()


def _with_calendar_features(performances: DataFrame) -> DataFrame:
    return performances.withColumns(
        {"weekday": F.weekday("dat"), "month": F.month("dat")}
    )


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
