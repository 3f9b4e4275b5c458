"""Estimate the probability that a host's ticket revenue is less than its fee for a visiting show."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import is_home_performance
from stagebook.models.attendance import (
    AttendanceModel,
    in_training_period,
    sales_history,
    in_evaluation_period,
)
from stagebook.operators.seats import with_sales
from stagebook.sources.folders import materialize
from stagebook.sources.schemas import PERFORMANCE_KEY
from stagebook.sources.tables import Tables

# One in this many past visits is held out from the attendance model to calibrate for its prediction error.
_CALIBRATION_INTERVAL = 3


def host_loss_risk(tables: Tables, cutoff: date) -> DataFrame:
    """Predict loss_probability for each priced visit on or after ``cutoff``, training on earlier data.

    The attendance model gives a visit's expected margin, and a logistic regression maps margins
    to probabilities. The two are trained on disjoint visits, because calibrating on the attendance
    model's own training data would give overconfident probabilities.
    """
    history = sales_history(tables, cutoff)
    is_holdout = _is_priced_visit() & (
        F.pmod(F.xxhash64(*PERFORMANCE_KEY), F.lit(_CALIBRATION_INTERVAL)) == 0
    )
    attendance_model = AttendanceModel.fit(history.where(~is_holdout))
    holdout_df = attendance_model.predict(history.where(is_holdout))
    probability = _calibrate(
        materialize(
            holdout_df.select(_margin().alias("margin"), _is_loss().alias("label"))
        )
    )
    forecast = attendance_model.predict(
        tables.representation.where(~in_training_period(cutoff) & _is_priced_visit())
    )
    return forecast.withColumn("margin", _margin()).select(
        *PERFORMANCE_KEY, probability.alias("loss_probability")
    )


def risk_quality(
    tables: Tables, cutoff: date, risks: DataFrame
) -> dict[str, float | None]:
    """Evaluate the probabilities over the year starting at ``cutoff``. ROC AUC is None unless both classes occur."""
    visits = tables.representation.where(in_evaluation_period(cutoff)).join(
        risks, list(PERFORMANCE_KEY)
    )
    visit_sales = with_sales(
        visits, tables.ticket_show.where(in_evaluation_period(cutoff))
    )
    evaluation_df = materialize(
        visit_sales.select("loss_probability", _is_loss().alias("label"))
    )
    summary = evaluation_df.agg(
        F.count("*").alias("visits"),
        F.avg("label").alias("share_of_losses"),
        F.avg("loss_probability").alias("mean_probability"),
    ).first()
    has_both_classes = summary.share_of_losses not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="loss_probability").evaluate(
            evaluation_df
        )
        if has_both_classes
        else None
    )
    return {**summary.asDict(), "area_under_roc": auc}


def _calibrate(holdout_df: DataFrame) -> Column:
    """Fit the loss probability as a function of ``margin``. Return a constant unless both classes occur."""
    n_visits, n_losses = holdout_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_losses in (0, n_visits):
        return F.lit((n_losses + 1) / (n_visits + 2))
    training_df = holdout_df.withColumn("features", array_to_vector(F.array("margin")))
    model = LogisticRegression(regParam=0.1 / n_visits, tol=1e-4).fit(training_df)
    return 1 / (
        1 + F.exp(-(model.intercept + float(model.coefficients[0]) * F.col("margin")))
    )


def _is_priced_visit() -> Column:
    return ~is_home_performance() & F.isnotnull("global_price")


def _is_loss() -> Column:
    return (F.col("takings") < F.abs("global_price")).cast("double")


def _margin() -> Column:
    """Return the normalized margin of expected revenue over price, from -1 (no revenue) to 1 (zero price)."""
    revenue = F.greatest("expected_revenue", F.lit(0.0))
    price = F.abs("global_price").cast("double")
    return F.coalesce(F.try_divide(revenue - price, revenue + price), F.lit(1.0))
