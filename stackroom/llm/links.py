"""Build near-duplicate clusters from task-local links without materializing all pairs.

Each group of exact duplicates is searched once, through a representative. A task aggregates its links into one row
per linked node, holding the number of rows it links to and the root of its local component (`leader`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.graph.components import connected_components
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize

LINK_STATS_SCHEMA = "node long, leader long, links long"


class LinkStats:
    """Link counts and union-find state for one task's nodes. Node `i` represents `copies[i]` identical rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._parents = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at these indices. Each link must be recorded exactly once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def rows(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self._links)
        root_nodes = self._nodes[self._roots(linked)]
        return pa.record_batch(
            {
                "node": self._nodes[linked],
                "leader": root_nodes,
                "links": self._links[linked],
            }
        )

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parents[indices]
        while (self._parents[roots] != roots).any():
            roots = self._parents[indices] = self._parents[roots]
        return roots


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Group nodes by `digest`, replacing it with the group's smallest `node` (`representative`) and size (`copies`).

    A node with a null digest forms its own group.
    """
    groups = df.groupBy("digest").agg(
        F.min("node").alias("representative"), F.count("*").alias("copies")
    )
    singletons = df.filter("digest IS NULL").withColumns(
        {"representative": F.col("node"), "copies": F.lit(1)}
    )
    return skew_join(df, groups, "digest").unionByName(singletons).drop("digest")


def select_representatives(members: DataFrame) -> DataFrame:
    return members.filter("node = representative").select("node", "copies")


def assign_components(members: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id`, the smallest reachable node, to the output of `group_exact_duplicates`."""
    link_stats = materialize(link_stats)
    link_counts = link_stats.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components(link_stats.select("node", "leader")), "node"
    )
    return skew_join(
        members,
        components.withColumnRenamed("node", "representative"),
        "representative",
        "left",
    ).select(
        *members.columns,
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "representative").alias("component_id"),
    )
