"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.operators.joins import join_aggregate
from stagebook.sources.folders import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct bigint ``node`` with its component ID (the minimum node) and component size.

    ``edges`` has endpoints ``a`` and ``b``, which must be in ``nodes``. Direction and duplicates are ignored.

    Each iteration merges every node into a connected node chosen by random priority. This removes
    a constant fraction of the nodes on average, so the number of iterations is logarithmic in
    the component size, regardless of topology.
    """
    merge_maps = []
    remaining = materialize(_normalize_edges(edges))
    while not remaining.isEmpty():
        merge_map = materialize(_find_merge_targets(remaining, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        for endpoint in ("a", "b"):
            remaining = (
                remaining.join(merge_map.toDF(endpoint, "target"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("target", endpoint)
            )
        remaining = materialize(_normalize_edges(remaining))

    labelled = _resolve_merges(
        nodes.select("node", F.col("node").alias("target")), merge_maps
    )
    components = labelled.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregate(labelled, components, ["target"]).drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _resolve_merges(pointers: DataFrame, merge_maps: list[DataFrame]) -> DataFrame:
    """Resolve each target through all the merge maps, composing the later, smaller ones first."""
    if not merge_maps:
        return pointers
    resolved = _resolve_merges(merge_maps[0], merge_maps[1:]).toDF("target", "final")
    return pointers.join(resolved, "target", "left").select(
        "node", F.coalesce("final", "target").alias("target")
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the highest-priority node reachable from it within any one batch of edges.

    Using a whole Arrow batch, rather than only direct neighbours, contracts edges before the shuffle.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, priority_a, priority_b = (
                column.to_numpy() for column in batch.columns
            )
            endpoints = np.column_stack(
                [np.concatenate([priority_a, priority_b]), np.concatenate([a, b])]
            )
            nodes_by_priority, indices = np.unique(
                endpoints, axis=0, return_inverse=True
            )
            left, right = indices.reshape(2, -1)
            root = np.arange(len(nodes_by_priority))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes_by_priority[:, 1], "root": nodes_by_priority[root, 1]}
            )

    return (
        edges.select(
            "a", "b", F.xxhash64(F.lit(seed), "a"), F.xxhash64(F.lit(seed), "b")
        )
        .sortWithinPartitions("a")
        .mapInArrow(find_roots, "node bigint, root bigint")
        .groupBy("node")
        .agg(F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("target"))
    )
