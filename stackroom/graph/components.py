"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each round, every node merges into the neighbour with the smallest hash, unless its own hash is
smaller. This removes a constant fraction of the nodes, so the number of rounds is logarithmic in the
graph's size rather than proportional to its diameter. High-degree nodes are handled by aggregation alone.

Each hash seed is reused for several rounds. A high-degree node takes the smallest hash in its
neighbourhood in the first round, so all its neighbours merge into it in the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.graph.links import BOOK, USER, as_nodes
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained

ROUNDS_PER_SEED = 4


@self_contained
def components(links: DataFrame) -> DataFrame:
    """Return every node with its component's smallest book id, book count and reader count."""
    links = materialize(links)
    # Merge each reader into one of their books first, leaving a book-only graph.
    readers = links.groupBy(USER).agg(F.min(BOOK).alias("root"))
    merges = _contract(
        _canonicalize_edges(skew_join(links, readers, USER), BOOK, "root")
    )

    nodes = as_nodes(
        {
            USER: readers,
            BOOK: links.select(BOOK).distinct().withColumn("root", F.col(BOOK)),
        }
    )
    if merges:
        nodes = _relabel_nodes(nodes, "root", _compose_merges(merges))
    nodes = materialize(nodes)
    component_stats = nodes.groupBy("root").agg(
        F.expr("min(node_id) FILTER (WHERE node_type = 'book') AS component_id"),
        F.expr("count_if(node_type = 'book') AS component_books"),
        F.expr("count_if(node_type = 'user') AS component_users"),
    )
    return skew_join(nodes, component_stats, "root").drop("root")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each non-isolated `node` and the `smallest` id in its component."""
    edges = _canonicalize_edges(pairs, *pairs.columns)
    merges = _contract(edges)
    if not merges:
        return edges.toDF("node", "smallest").limit(0)
    leaders = materialize(_compose_merges(merges))
    return skew_join(
        leaders,
        leaders.groupBy("leader").agg(F.min("node").alias("smallest")),
        "leader",
    ).drop("leader")


def _contract(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, and return each round's `node` to `leader` mapping."""
    edges, merges = materialize(edges), []
    while not edges.isEmpty():
        leaders = materialize(
            _choose_leaders(edges, seed=len(merges) // ROUNDS_PER_SEED)
        )
        merges.append(leaders)
        edges = materialize(
            _canonicalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders),
                "a",
                "b",
            )
        )
    return merges


def _canonicalize_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return edges.filter("a < b").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        f"{min_hash_endpoint} AS offer", "explode(array(a, b)) AS node"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS leader")
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its leader, leaving unmapped ids unchanged."""
    joined = skew_join(df, leaders.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Map each node to its final leader. Composing in reverse keeps every join but the last small."""
    composed = merges[-1]
    for leaders in reversed(merges[:-1]):
        composed = _relabel_nodes(leaders, "leader", composed)
    return composed
