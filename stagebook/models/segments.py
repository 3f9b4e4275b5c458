"""Segment customers by ticket count, mean ticket price and number of distinct companies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagebook.sources.folders import materialize

_FEATURE_COLUMNS = ("n_tickets", "mean_price", "n_companies")
_MAX_FIT_ATTEMPTS = 10


def customer_profiles(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets per customer into n_tickets, mean_price and n_companies (distinct companies)."""
    return tickets.groupBy("id_customer").agg(
        F.count("*").alias("n_tickets"),
        (F.sum("price_ticket").cast("double") / F.count("*")).alias("mean_price"),
        F.count_distinct("id_theater").alias("n_companies"),
    )


def audience_segments(tickets: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return each customer's profile and k-means segment, from 0 to ``k`` - 1.

    The two counts are log-transformed, and all three features are standardised. Many customers
    share a profile, so clustering runs on the distinct profiles, weighted by customer count.
    """
    customers = materialize(customer_profiles(tickets))
    features = _standardise_features(
        customers, [F.log("n_tickets"), F.col("mean_price"), F.log("n_companies")]
    )
    profiles = materialize(
        customers.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    k = profiles.limit(k).count()
    if k < 2:
        return customers.withColumn("segment", F.lit(0))
    model = _fit_kmeans(profiles.select(features, "count"), k, seed)
    return model.transform(customers.select("*", features)).drop("features")


def _standardise_features(customers: DataFrame, features: list[Column]) -> Column:
    """Build a vector of features scaled to zero mean and unit variance. Constant features become 0."""
    stats = customers.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    scaled = (
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    )
    return array_to_vector(F.array(*scaled)).alias("features")


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with new initial centroids in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=100, tol=1e-2
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(points)
        )
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"found no clustering that uses all {k} segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
