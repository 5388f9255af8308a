"""Compute the connected components of a graph without enumerating all pairs within a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.operators.joins import join_skewed
from equity_engine.workspace import materialize, working_copies

PARTIAL_COMPONENTS_SCHEMA = "node long, n_links long, root long"


class PartialComponents:
    """Task-local union-find that tracks each node's edge count and its root in a spanning forest."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self.nodes = nodes
        self.copies = copies
        self.n_links = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between the nodes at these indices. An edge counts once per copy of its opposite endpoint."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (needs_merge := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[needs_merge]]
            right = self.roots[right[needs_merge]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def columns(self) -> dict[str, np.ndarray]:
        """Return the ``PARTIAL_COMPONENTS_SCHEMA`` columns for nodes with at least one edge."""
        has_edges = self.n_links > 0
        return {
            "node": self.nodes[has_edges],
            "n_links": self.n_links[has_edges],
            "root": self.nodes[self.roots[has_edges]],
        }


def merge_partial_components(partials: DataFrame) -> DataFrame:
    """Merge per-task results into one row per node, with total ``n_links`` and ``component`` (lowest reachable node).

    The forests are merged by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), so even long chains converge in a few iterations.
    """
    with working_copies("components") as checkpoint:
        partials = checkpoint(partials)
        edges = _canonicalize_edges(partials, "node", "root")
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(_large_star(edges)))
        edge_counts = partials.select("node", "n_links", F.col("node").alias("centre"))
        star_edges = edges.select("high", F.lit(0), "low")
        by_node = edge_counts.union(star_edges).groupBy("node")
        return materialize(
            by_node.agg(
                F.sum("n_links").alias("n_links"), F.min("centre").alias("component")
            ),
            "linked",
        )


def _canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    neighbour_bounds = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
    )
    return not neighbour_bounds.filter(
        (F.col("least") < F.col("node")) & (F.col("least") < F.col("most"))
    ).count()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    joined_df = join_skewed(
        edges,
        _smallest_neighbours(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = join_skewed(edges, _smallest_neighbours(edges), ["high"])
    leaf_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        leaf_node.alias("high"), F.col("least").alias("low")
    ).distinct()
