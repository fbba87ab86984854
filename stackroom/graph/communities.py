"""Community detection on the reader-book graph, based on alternating modularity optimization (Barber, 2007).

With the book communities fixed, each reader is assigned the community whose share of their books' votes most
exceeds its expected share; the books are then updated the same way. The graph is bipartite, so all nodes
on one side can be updated in parallel.

Votes are weighted by the confidence of the node's assignment. A bestseller read by every community, or a
book with a single reader, therefore has little influence on its neighbours.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stackroom.graph.links import BOOK, OPPOSITE, USER, ReaderGraph
from stackroom.operators.ranking import top_n_overall

log = logging.getLogger(__name__)

# Degree at which a node's vote weight is halved.
HALF_CONFIDENCE_DEGREE = 10
MIN_VOTE_WEIGHT = 1e-9
TOLERANCE = 0.005


def find_communities(
    graph: ReaderGraph, num_communities: int = 16, tolerance: float = TOLERANCE
) -> dict[str, DataFrame]:
    """Return a DataFrame per side with each node's `degree` and `community` (an id below `num_communities`).

    Each iteration updates both sides. The search stops once an iteration improves the chance-adjusted share of
    votes matching their receiver's community by less than `tolerance`. That share is at most 1, ensuring termination.
    """
    assignments = {
        side: _init_communities(graph, side, num_communities) for side in OPPOSITE
    }
    agreements = [-math.inf]
    while graph.link_count and (
        len(agreements) < 2 or agreements[-1] - agreements[-2] >= tolerance
    ):
        assignments[USER], user_agreement = _propagate_labels(
            graph, BOOK, assignments[BOOK], num_communities
        )
        assignments[BOOK], book_agreement = _propagate_labels(
            graph, USER, assignments[USER], num_communities
        )
        agreements.append((user_agreement + book_agreement) / 2)
    log.info("communities settled after %d rounds", len(agreements) - 1)
    return {side: df.drop("vote") for side, df in assignments.items()}


def _init_communities(graph: ReaderGraph, side: str, num_communities: int) -> DataFrame:
    """Seed each community with one of the highest-degree nodes, and assign the rest randomly with half a vote.

    With purely random initialization, communities look more alike as the graph grows and take longer to separate.
    """
    nodes = graph.nodes(side)
    seed_nodes = top_n_overall(nodes, [F.desc("degree"), side], num_communities).select(
        side, "rank"
    )
    return nodes.join(seed_nodes, side, "left").selectExpr(
        side,
        "degree",
        f"coalesce(rank - 1, pmod(xxhash64({side}), {num_communities})) AS community",
        "IF(rank IS NULL, 0.5D, 1D) AS vote",
    )


def _propagate_labels(
    graph: ReaderGraph, side: str, source_nodes: DataFrame, num_communities: int
) -> tuple[DataFrame, float]:
    """Return the opposite side's assignments and agreement score, given each source node's `community` and `vote`."""
    target_side = OPPOSITE[side]

    def community_array_sql(template: str) -> str:
        return f"array({', '.join(map(template.format, range(num_communities)))})"

    grouped_votes = graph.send(side, source_nodes.drop("degree")).groupBy(target_side)
    vote_sums = grouped_votes.agg(
        F.count("*").alias("degree"),
        F.sum("vote").alias("all_votes"),
        F.expr(community_array_sql("sum(IF(community = {}, vote, 0))")).alias("votes"),
    )
    observation = Observation()
    metrics = F.expr(community_array_sql("sum(votes[{}])")).alias("votes"), F.expr(
        "sum(array_max(votes)) AS agreeing"
    )
    vote_sums = graph.workspace.table(vote_sums.observe(observation, *metrics))

    totals = observation.get["votes"]
    agreement = observation.get["agreeing"] / sum(totals) - sum(
        (total / sum(totals)) ** 2 for total in totals
    )
    expected_shares = ", ".join(f"{total / sum(totals)!r}D" for total in totals)
    surpluses_sql = f"zip_with(votes, array({expected_shares}), (inside, chance) -> inside / all_votes - chance)"
    assignments = vote_sums.selectExpr(
        target_side, "degree", f"{surpluses_sql} AS surpluses"
    ).selectExpr(
        target_side,
        "degree",
        "array_position(surpluses, array_max(surpluses)) - 1 AS community",
        f"greatest(array_max(surpluses) * degree / (degree + {HALF_CONFIDENCE_DEGREE}), {MIN_VOTE_WEIGHT}) AS vote",
    )
    return assignments, agreement
