"""Query entry points that run the models on a data directory.

Predictive models are also evaluated on held-out dates or sales. They publish their output to
``<target>/<query>``, write the metrics alongside it in ``_metrics.json``, and log the metrics.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stagebook.models import attendance, loss_risk, segments
from stagebook.models.recommendations import Recommender, count_hits
from stagebook.session import bounded_tasks, run_concurrently
from stagebook.sources.books import open_tables
from stagebook.sources.folders import Location, publishing, create_scratch_folder
from stagebook.standard import FEED_YEAR, TRAINING_CUTOFF

logger = logging.getLogger(__name__)


def attendance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict seats sold and revenue for each performance on or after the cutoff."""
    tables = open_tables(spark, data_dir)
    forecast = attendance.attendance_forecast(tables, cutoff)
    evaluate = partial(attendance.forecast_errors, tables, cutoff)
    return _publish("attendance_forecast", forecast, target, evaluate).drop(
        "baseline_seats"
    )


def host_loss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that the host loses money on each visit on or after the cutoff."""
    tables = open_tables(spark, data_dir)
    risks = loss_risk.host_loss_risk(tables, cutoff)
    return _publish(
        "host_loss_risk", risks, target, partial(loss_risk.risk_quality, tables, cutoff)
    )


def show_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    year: int = FEED_YEAR,
    k: int = 5,
) -> DataFrame:
    """Recommend the top ``k`` shows scheduled in ``year`` for each customer."""
    tables = open_tables(spark, data_dir)
    with bounded_tasks(spark, max(tables.tickets.count(), tables.ticket_show.count())):
        recommender = Recommender.fit(tables, year)

    def evaluate(recommended: DataFrame) -> dict[str, int]:
        # Only customers with later purchases can produce a hit, so compute the baseline just for them.
        holdout_sales = tables.ticket_feed
        recs_by_metric = {
            "model_hits": recommended,
            "baseline_hits": recommender.most_popular(holdout_sales, k),
        }
        return dict(
            zip(
                recs_by_metric,
                run_concurrently(
                    spark,
                    partial(count_hits, sales=holdout_sales),
                    recs_by_metric.values(),
                ),
            )
        )

    with bounded_tasks(spark, recommender.followers.count(), fan_out=k):
        return _publish(
            "show_recommendations", recommender.recommend(k), target, evaluate
        )


def audience_segments(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Cluster customers by ticket count, mean ticket price and number of distinct companies."""
    return segments.audience_segments(open_tables(spark, data_dir).tickets, k)


def _publish(
    name: str,
    df: DataFrame,
    target: str | None,
    evaluate: Callable[[DataFrame], Mapping],
) -> DataFrame:
    spark = df.sparkSession
    output_dir = f"{target or create_scratch_folder(spark)}/{name}"
    with publishing(spark, output_dir) as staging_dir:
        df.write.parquet(staging_dir)
        metrics = json.dumps(
            evaluate(spark.read.schema(df.schema).parquet(staging_dir))
        )
        Location(spark, f"{staging_dir}/_metrics.json").write_text(metrics)
    logger.info("%s: %s", name, metrics)
    return spark.read.schema(df.schema).parquet(output_dir)
