"""Book recommendations based on reader communities.

Readers are clustered by reading history. Each reader's candidates come from three ranked lists: books popular
in their community, books most specific to their community, and globally popular books as a fallback for
short lists. This avoids a cross join of readers and books.

The lists are combined by reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009), so about one
recommendation in four is community-specific, however dominant the bestsellers are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackroom.graph.communities import find_communities
from stackroom.graph.links import BOOK, USER, ReaderGraph
from stackroom.operators.unseen import top_n_unseen, rank_list_entries
from stackroom.scratch import Workspace, materialize

COMMUNITY_SPECIFIC_WEIGHT = 0.3
GLOBAL_WEIGHT = 0.05

# Smoothing for community specificity: a community's share of a book's readers assumes this many extra outside readers.
OUTSIDE_READERS = 30

# SQL expressions for the ids of each `community`'s three candidate lists.
_FAVOURITES = "2 * community"
_PARTICULAR = "2 * community + 1"
_EVERYONE = "-1L"


@dataclass(frozen=True)
class PreferenceModel:
    """`readers` maps each `user_id` to a `community`; `lists` has `list_id`, `place`, `book_id` and `score`."""

    readers: DataFrame
    lists: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreferenceModel:
        return cls(
            spark.read.parquet(f"{path}/readers"), spark.read.parquet(f"{path}/lists")
        )

    def recommend(self, seen: DataFrame, top_n: int = 10) -> DataFrame:
        """Return each known reader's top books, excluding the distinct (`user_id`, `book_id`) pairs in `seen`."""
        reader_lists = self.readers.join(
            seen.groupBy(USER).count(), USER, "left"
        ).selectExpr(
            USER,
            "coalesce(count, 0) AS seen_count",
            f"explode(array({_FAVOURITES}, {_PARTICULAR}, {_EVERYONE})) AS list_id",
        )
        return top_n_unseen(reader_lists, self.lists, seen, top_n)


def train_preference_model(links: DataFrame, path: str, groups: int = 16) -> None:
    """Train on distinct (`user_id`, `book_id`) pairs and save the model to the new directory `path`."""
    with Workspace(links.sparkSession) as workspace:
        graph = ReaderGraph(workspace, links)
        assignments = find_communities(graph, groups)[USER].select(USER, "community")
        lists = rank_list_entries(
            _score_list_entries(graph, materialize(assignments, f"{path}/readers"))
        )
        lists.select(
            "list_id", "place", BOOK, F.expr("weight / place AS score")
        ).write.parquet(f"{path}/lists")


def _score_list_entries(graph: ReaderGraph, readers: DataFrame) -> DataFrame:
    """Return the books in each candidate list, with the list's `weight` and the `score` used for ranking."""
    books = graph.nodes(BOOK)
    community_counts = (
        graph.send(USER, readers).groupBy("community", BOOK).count().join(books, BOOK)
    )
    # The fractional term breaks ties in favour of the book with more readers overall.
    popular_sql = f"{_FAVOURITES}, 1D, count + degree / (degree + 1)"
    specific_sql = f"{_PARTICULAR}, {COMMUNITY_SPECIFIC_WEIGHT}D, count / (degree + {OUTSIDE_READERS})"
    entries = community_counts.selectExpr(
        BOOK, f"stack(2, {popular_sql}, {specific_sql}) AS (list_id, weight, score)"
    )
    return entries.union(
        books.selectExpr(BOOK, _EVERYONE, f"{GLOBAL_WEIGHT}D", "degree")
    )
