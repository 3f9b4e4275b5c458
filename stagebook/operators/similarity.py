"""Jaccard set similarity join using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Candidate pairs come from a self-join on shared members. Each set's most frequent members are *deferred* (left out
of its prefix), as long as they can't reach the threshold on their own. Members common to every set thus generate no
candidates, and no qualifying pair is missed. Deferred members are looked up only for pairs that could still qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagebook.operators.joins import join_aggregate
from stagebook.sources.folders import materialize

# Members in at most this many sets are cheap to self-join. More frequent ones are joined in tiles of this side length.
_TILE_SIDE = 100

_PAIR_KEY = ["small", "large"]


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has ``set_id`` and ``member`` columns and may contain duplicates. Sets with fewer than ``min_size``
    members are excluded. The result has set_a < set_b, their sizes and the exact similarity in ``overlap``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    shared_members = find_shared_members(members, threshold, min_size)
    candidates = materialize(
        generate_candidate_pairs(shared_members).where(
            _jaccard_similarity(F.col("common") + F.col("n_deferred")) >= threshold
        )
    )
    deferred_members = shared_members.where("deferred").select(
        F.col("set_id").alias("small"), "member"
    )
    frequent_members = shared_members.where(F.col("reach") > _TILE_SIDE).select(
        F.col("set_id").alias("large"), "member"
    )
    deferred_matches = (
        candidates.join(deferred_members, "small")
        .join(frequent_members, ["large", "member"])
        .groupBy(*_PAIR_KEY)
        .count()
    )
    similarity = _jaccard_similarity(F.col("common") + F.coalesce("count", F.lit(0)))
    is_id_ordered = F.col("small") < F.col("large")
    return (
        candidates.join(deferred_matches, _PAIR_KEY, "left")
        .where(similarity >= threshold)
        .select(
            F.least(*_PAIR_KEY).alias("set_a"),
            F.greatest(*_PAIR_KEY).alias("set_b"),
            F.when(is_id_ordered, F.col("small_size"))
            .otherwise(F.col("large_size"))
            .alias("size_a"),
            F.when(is_id_ordered, F.col("large_size"))
            .otherwise(F.col("small_size"))
            .alias("size_b"),
            similarity.alias("overlap"),
        )
    )


def find_shared_members(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return each set's members that also occur in another set, with their frequency (``reach``) and ``deferred`` flag.

    A set's ``size`` and ``n_deferred`` come from its frequency histogram, which stays small even for large sets.
    """
    distinct_members = materialize(members.select("set_id", "member").distinct())
    frequencies = distinct_members.groupBy("member").agg(F.count("*").alias("reach"))
    with_frequency = materialize(
        join_aggregate(distinct_members, frequencies, ["member"])
    )

    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("reach"))
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "wider": F.sum("count").over(frequency_window),
        "size": F.sum("count").over(set_window),
    }
    histogram = with_frequency.groupBy("set_id", "reach").count().withColumns(sums)
    # Sharing only these members with a set of equal or greater size can't reach the threshold.
    is_below_threshold = (
        F.col("wider") / (2 * F.col("size") - F.col("wider")) < threshold
    )
    is_deferrable = is_below_threshold & (F.col("reach") > _TILE_SIDE)
    set_stats = histogram.groupBy("set_id", "size").agg(
        F.min(F.when(is_deferrable, F.col("reach"))).alias("deferred_from"),
        F.max(F.when(is_deferrable, F.col("wider")).otherwise(0)).alias("n_deferred"),
    )
    enriched = join_aggregate(
        with_frequency.where(F.col("reach") > 1),
        set_stats.where(F.col("size") >= min_size),
        ["set_id"],
    )
    is_deferred = F.coalesce(F.col("reach") >= F.col("deferred_from"), F.lit(False))
    return materialize(
        enriched.withColumn("deferred", is_deferred).drop("deferred_from")
    )


def generate_candidate_pairs(shared_members: DataFrame) -> DataFrame:
    """Pair each ``small`` set with the ``large`` sets containing any of its non-deferred members, counted in ``common``.

    Each tile has its own join key, which spreads a frequent member's pairs across many tasks.
    """
    num_tiles = F.ceil(F.col("reach") / _TILE_SIDE)
    hashed_tile = F.pmod(F.xxhash64("set_id"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    tiled_cols = ["member", hashed_tile, all_tiles, "set_id", "size"]
    left = shared_members.where(~F.col("deferred")).select(*tiled_cols, "n_deferred")
    left = left.toDF("member", "row", "column", "small", "small_size", "n_deferred")
    right = shared_members.select(*tiled_cols).toDF(
        "member", "column", "row", "large", "large_size"
    )
    tie_breaker = F.when(
        F.col("small_size") == F.col("large_size"), F.col("small") < F.col("large")
    )
    return (
        left.join(right.hint("merge"), ["member", "row", "column"])
        .where(tie_breaker.otherwise(F.col("small_size") < F.col("large_size")))
        .groupBy(*_PAIR_KEY, "small_size", "large_size", "n_deferred")
        .agg(F.count("*").alias("common"))
    )


def _jaccard_similarity(intersection_size: Column) -> Column:
    return intersection_size / (
        F.col("small_size") + F.col("large_size") - intersection_size
    )
