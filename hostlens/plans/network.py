"""Runnable network queries over the tables under `base_dir`.

The network links each seller to the hosts who sold its goods in their shows
(community-listing order rows, every row counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import graph
from hostlens.sources.tables import read_input


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.community_edges(read_input(spark, base_dir, "dw_orders"), read_input(spark, base_dir, "dw_shows"))


def seller_host_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of sellers and hosts; component id is the smallest user id."""
    return graph.connected_components(_edges(spark, base_dir))


def host_influence_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank score of every user in the seller -> host network."""
    return graph.pagerank(_edges(spark, base_dir))
