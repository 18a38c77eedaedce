"""Link-graph algorithms over the current link store: PageRank, HITS,
weakly connected components and hop distance to the main hub.

Every function takes ``(spark, base_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlink.operators import graph
from trendlink.operators.links import link_edges
from trendlink.sources.tables import link_rows

# The hub every page is measured against.
MAIN_HUB = "https://www.hubportal.example/"


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_edges(link_rows(spark, base_dir)).select("source", "target")


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """(node, rank) for every source and target, damping 0.85."""
    return graph.pagerank(_edges(spark, base_dir))


def hits_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(node, hub, authority) for every source and target."""
    return graph.hits(_edges(spark, base_dir))


def weakly_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """(node, component, size): components ignoring edge direction."""
    return graph.weakly_connected_components(_edges(spark, base_dir))


def hop_distance_to_hub(spark: SparkSession, base_dir: str, hub: str = MAIN_HUB) -> DataFrame:
    """(node, hops): fewest links from each node to the hub."""
    return graph.hops_to(_edges(spark, base_dir), hub)
