"""PageRank on the undirected reader-book graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.concurrency import run_concurrently
from stackroom.graph.links import OPPOSITE, ReaderGraph, as_nodes

ROUNDS_PER_CHECKPOINT = 4


def pagerank(graph: ReaderGraph, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Return each node's `degree` and PageRank `score`. Scores are initialized uniformly and always sum to 1."""
    uniform_score = 1 / max(graph.node_count, 1)
    scores = {
        side: graph.nodes(side).withColumn("score", F.lit(uniform_score))
        for side in OPPOSITE
    }

    def propagate_scores(side: str) -> DataFrame:
        contributions = graph.send(
            side, scores[side].selectExpr(side, "score / degree AS share")
        )
        score = (1 - damping) * uniform_score + damping * F.sum("share")
        return contributions.groupBy(OPPOSITE[side]).agg(
            F.count("*").alias("degree"), score.alias("score")
        )

    for iteration in range(rounds):
        if iteration and iteration % ROUNDS_PER_CHECKPOINT == 0:
            checkpointed = run_concurrently(
                graph.links.sparkSession, graph.workspace.table, list(scores.values())
            )
            scores = dict(zip(scores, checkpointed))
        scores = {OPPOSITE[side]: propagate_scores(side) for side in scores}
    return as_nodes(scores)
