"""Graph reports on the network of theatres linked by away performances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagebook.functions.amounts import is_home_performance
from stagebook.operators.components import connected_components
from stagebook.operators.pagerank import pagerank
from stagebook.sources.tables import Tables


def touring_circuits(tables: Tables) -> DataFrame:
    """Return each theatre's circuit: its connected component in the touring graph, identified by its lowest id."""
    edges = tables.representation.select(
        F.col("id_theater_company").alias("a"), F.col("id_theater_hall").alias("b")
    )
    edge_nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    nodes = edge_nodes.union(tables.theater_hall.select("id_theater")).distinct()
    return connected_components(nodes, edges).toDF(
        "id_theater", "circuit", "circuit_size"
    )


def touring_influence(performances: DataFrame) -> DataFrame:
    """Return each theatre's counts of invitations sent and received, and its PageRank in the invitation graph.

    Each away performance counts as one invitation, a directed edge from its host to its producer.
    """
    edges = performances.where(~is_home_performance()).select(
        F.col("id_theater_hall").alias("source"),
        F.col("id_theater_company").alias("target"),
        F.lit(1).alias("weight"),
    )
    return pagerank(edges).toDF("id_theater", "hosted", "invited", "score")
