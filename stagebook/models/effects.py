"""Ridge regression on categorical factors with distributed coefficients.

There is one coefficient per hall and per show, which at scale is too many to hold on one machine.
The coefficients are stored as DataFrames and estimated by backfitting: each factor in turn is set to
the regularized mean of the residuals left by the other factors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.sources.folders import materialize

Factor = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveEffects:
    """An additive model with a global mean and one effects table per factor, keyed by the factor's columns."""

    mean: float
    effects: Mapping[Factor, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        factors: Sequence[Factor],
        n_iter: int = 2,
        shrinkage: float = 1.0,
    ) -> AdditiveEffects:
        """Fit on a materialized DataFrame. ``shrinkage`` is a pseudo-count of zero-effect rows per factor level."""
        mean = df.agg(F.avg(target_col)).first()[0] or 0.0
        effects: dict[Factor, DataFrame] = {}
        for factor in list(factors) * n_iter:
            effects.pop(factor, None)
            residual = F.col(target_col) - F.col("_others")
            effects[factor] = materialize(
                cls(mean, effects)
                .predict(df, "_others")
                .groupBy(*factor)
                .agg((F.sum(residual) / (F.count("*") + shrinkage)).alias("_effect"))
            )
        return cls(mean, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Factor levels not seen in training contribute zero."""
        predictions = df.withColumn(output_col, F.lit(self.mean))
        for factor, effects_df in self.effects.items():
            joined = predictions.join(effects_df, list(factor), "left")
            predictions = joined.select(
                *df.columns,
                (F.col(output_col) + F.coalesce("_effect", F.lit(0.0))).alias(
                    output_col
                ),
            )
        return predictions
