"""Analytics table definitions: their schemas and the SQL that populates them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DataType, StructType

from stackroom.analytics.statements import Statement
from stackroom.entities import (
    AUTHORS,
    BIGINT,
    BOOKS,
    DOUBLE,
    RECORD_TIME,
    Entity,
    extend_schema,
    build_schema,
)
from stackroom.functions.ratings import COMPARISON_DECIMALS

LIST_SIZE = 10

# Book columns excluded from the ranking tables.
_NOT_SHOWN = ("publication_day", "publication_year", "publication_month", "published")

_BY_COUNT, _BY_RATING = "count", "rating"
_ORDER_BY_CLAUSES = {
    _BY_COUNT: "review_count DESC",
    _BY_RATING: f"round(mean_rating, {COMPARISON_DECIMALS}) DESC NULLS FIRST",
}


@dataclass(frozen=True)
class RankingTable:
    """Definition of an author or book ranking table. `reads` lists the upstream tables to populate first."""

    name: str
    subject: Entity
    schema: StructType = field(compare=False)
    sql: str
    mean_column: str | None = None
    reads: tuple[RankingTable, ...] = ()


def totals_statement(*subjects: Entity) -> Statement:
    """Build the single-pass aggregation of the window's reviews by `subject` and `id`, shared by all rankings."""
    keys = ", ".join(subject.key for subject in subjects)
    when_clauses = " ".join(
        f"WHEN grouping({subject.key}) = 0 THEN '{subject.name}'"
        for subject in subjects
    )
    subject_expr = (
        f"CASE {when_clauses} END" if len(subjects) > 1 else f"'{subjects[0].name}'"
    )
    group_by = f"GROUPING SETS ({keys})" if len(subjects) > 1 else keys
    return Statement(
        "totals",
        f"""
        SELECT {subject_expr} AS subject, coalesce({keys}) AS id,
               count(review_id) AS review_count, avg(nanvl(review_rating, NULL)) AS mean_rating
        FROM {{reviews}}
        WHERE {RECORD_TIME} > CAST(:window_start AS TIMESTAMP_NTZ)
          AND {RECORD_TIME} < CAST(:window_end AS TIMESTAMP_NTZ)
        GROUP BY {group_by}
        """,
    )


def top_ids_statement(*subjects: Entity) -> Statement:
    """Build the statement that selects the top N ids per subject and `ranking`, shared by downstream statements."""
    subqueries = (
        f"({_top_ids_sql(subject, ranking)})"
        for subject in subjects
        for ranking in _ORDER_BY_CLAUSES
    )
    return Statement("leaders", " UNION ALL ".join(subqueries))


def shortlist_statement(subject: Entity) -> Statement:
    """Build a semi join that filters a subject to the ids in either ranking, so its table is scanned only once."""
    top_ids_sql = (
        f"SELECT id AS {subject.key} FROM {{leaders}} WHERE subject = '{subject.name}'"
    )
    return Statement(
        subject.name,
        f"SELECT * FROM {{{subject.name}}} SEMI JOIN ({top_ids_sql}) USING ({subject.key})",
    )


def _top_ids_sql(subject: Entity, ranking: str) -> str:
    return f"""
        SELECT *, '{ranking}' AS ranking FROM {{totals}} WHERE subject = '{subject.name}'
        ORDER BY {_ORDER_BY_CLAUSES[ranking]}, id NULLS LAST LIMIT :list_size
        """


def _ranking_schema(subject: Entity, **measures: DataType) -> StructType:
    detail_columns = {
        c.name: c.dataType
        for c in subject.schema.fields[1:]
        if c.name not in _NOT_SHOWN
    }
    return build_schema(**{subject.key: BIGINT}, **measures, **detail_columns)


def _ranking_sql(subject: Entity, measure: str, ranking: str) -> str:
    """Build SQL joining the top N ids to their details. Unmatched ids are not replaced, and tied records all appear."""
    return f"""
        SELECT details.*, {measure}
        FROM {{leaders}} AS leaders
        JOIN {{{subject.name}}} AS details ON leaders.id = details.{subject.key}
        WHERE leaders.subject = '{subject.name}' AND leaders.ranking = '{ranking}'
        """


def _build_most_reviewed_table(subject: Entity) -> RankingTable:
    sql = _ranking_sql(subject, "review_count", _BY_COUNT)
    return RankingTable(
        f"popular_{subject.name}_review_count",
        subject,
        _ranking_schema(subject, review_count=BIGINT),
        sql,
    )


def _build_best_rated_table(subject: Entity, mean_column: str) -> RankingTable:
    sql = _ranking_sql(subject, f"mean_rating AS {mean_column}", _BY_RATING)
    return RankingTable(
        f"popular_{subject.name}_average_rating",
        subject,
        _ranking_schema(subject, **{mean_column: DOUBLE}),
        sql,
        mean_column,
    )


MOST_REVIEWED_AUTHORS = _build_most_reviewed_table(AUTHORS)
BEST_RATED_AUTHORS = _build_best_rated_table(AUTHORS, "average_review_rating")
BEST_AUTHORS = RankingTable(
    "best_authors",
    AUTHORS,
    _ranking_schema(AUTHORS, review_count=BIGINT, average_review_rating=DOUBLE),
    """
    SELECT rated.*, counted.review_count
    FROM {popular_authors_average_rating} AS rated
    JOIN {popular_authors_review_count} AS counted ON rated.author_id = counted.author_id
    """,
    mean_column="average_review_rating",
    reads=(MOST_REVIEWED_AUTHORS, BEST_RATED_AUTHORS),
)

MOST_REVIEWED_BOOKS = _build_most_reviewed_table(BOOKS)
BEST_RATED_BOOKS = _build_best_rated_table(BOOKS, "average_reviews_rating")
BEST_BOOKS = RankingTable(
    "best_books",
    BOOKS,
    extend_schema(
        _ranking_schema(BOOKS, average_reviews_rating=BIGINT, review_count=BIGINT),
        mean_rating=DOUBLE,
    ),
    f"""
    SELECT rated.* EXCEPT (average_reviews_rating),
           try_cast(rint(round(rated.average_reviews_rating, {COMPARISON_DECIMALS})) AS BIGINT) AS average_reviews_rating,
           rated.average_reviews_rating AS mean_rating,
           counted.review_count
    FROM {{popular_books_average_rating}} AS rated
    JOIN {{popular_books_review_count}} AS counted ON rated.book_id = counted.book_id
    """,
    mean_column="mean_rating",
    reads=(MOST_REVIEWED_BOOKS, BEST_RATED_BOOKS),
)

POPULAR_RANKINGS = (
    MOST_REVIEWED_AUTHORS,
    BEST_RATED_AUTHORS,
    MOST_REVIEWED_BOOKS,
    BEST_RATED_BOOKS,
)
ALL_RANKINGS = (*POPULAR_RANKINGS, BEST_AUTHORS, BEST_BOOKS)
