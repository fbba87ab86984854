"""Tests for graph algorithms on topologies rare in real data, such as long chains and isolated components."""

import random
from collections import Counter

import pytest

from stackroom.graph import queries
from stackroom.graph.components import components
from stackroom.scratch import Workspace
from tests.comparison import assert_same_rows
from tests.rows import create_df


@pytest.fixture
def workspace(spark):
    with Workspace(spark) as scratch_workspace:
        yield scratch_workspace


def create_links_df(spark, edges):
    return create_df(spark, "user_id bigint, book_id bigint", edges)


def build_chain_edges(book_ids):
    """Return (user, book) edges that connect each pair of consecutive books through one user."""
    return [
        (user, book)
        for user in range(len(book_ids) - 1)
        for book in book_ids[user : user + 2]
    ]


def modularity(edges, nodes):
    community_by_node = {(row.node_type, row.node_id): row.community for row in nodes}
    edge_communities = [
        (community_by_node["user", user], community_by_node["book", book])
        for user, book in edges
    ]
    volumes = Counter(label for pair in edge_communities for label in pair)
    return sum(a == b for a, b in edge_communities) / len(edge_communities) - sum(
        (volume / 2 / len(edge_communities)) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_long_chain_and_isolated_subgraph(spark):
    book_ids = random.Random(1).sample(range(-5, 295), 300)
    nodes_df = components(
        create_links_df(spark, [*build_chain_edges(book_ids), (900, 700), (901, 700)])
    )
    sizes_df = nodes_df.groupBy(
        "component_id", "component_books", "component_users"
    ).count()
    assert_same_rows(sizes_df, [(-5, 300, 299, 599), (700, 1, 2, 3)])
