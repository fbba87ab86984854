"""Breadth-first search between books connected by shared readers."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.graph.links import BOOK, OPPOSITE, USER, ReaderGraph
from stackroom.scratch import materialize


def most_read_book(graph: ReaderGraph) -> DataFrame:
    """Return the id of the book with the most readers, breaking ties by smallest id."""
    return graph.nodes(BOOK).orderBy(F.desc("degree"), BOOK).limit(1).select(BOOK)


def compute_hop_distances(graph: ReaderGraph, source_books: DataFrame) -> DataFrame:
    """Return each book's `reader_count` and minimum shared-reader `hops` from `source_books` (null if unreachable).

    The search alternates between books and readers, so it never generates book pairs.
    """
    levels_path = graph.workspace.new_path()
    books = source_books
    readers = graph.links.select(USER).limit(0)
    for hops in itertools.count():
        books = materialize(books, f"{levels_path}/hops={hops}")
        if books.isEmpty():
            break
        readers = graph.workspace.table(_expand_frontier(graph, BOOK, books, readers))
        books = _expand_frontier(graph, USER, readers, books)
    distances = graph.links.sparkSession.read.schema(
        f"{BOOK} BIGINT, hops INT"
    ).parquet(levels_path)
    return (
        graph.nodes(BOOK)
        .withColumnRenamed("degree", "reader_count")
        .join(distances, BOOK, "left")
    )


def _expand_frontier(
    graph: ReaderGraph, side: str, frontier: DataFrame, previous_frontier: DataFrame
) -> DataFrame:
    """Return the unvisited neighbours. Edges are undirected, so only the previous frontier needs to be excluded."""
    neighbours = graph.send(side, frontier).select(OPPOSITE[side]).distinct()
    return neighbours.join(previous_frontier, OPPOSITE[side], "anti")
