"""Checks for constraints that the warehouse declares but cannot enforce: primary and foreign keys, ranges, lengths."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.entities import (
    AUTHORS,
    BOOKS,
    RECORD_TIME,
    REVIEWS,
    STRING,
    USERS,
    Entity,
)
from stackroom.frames import union_with_label, union_all
from stackroom.functions.ratings import MAX_RATING, MIN_RATING
from stackroom.operators.joins import skew_join
from stackroom.operators.versions import (
    count_latest_version_rows,
    get_latest_versions,
    filter_valid_versions,
)

# Each entity's foreign key columns, mapped to the entities they reference.
FOREIGN_KEYS = {
    REVIEWS: {"user_id": USERS, "book_id": BOOKS, "author_id": AUTHORS},
    BOOKS: {"authors": AUTHORS},
}

# The valid range of each checked column, as a SQL comparison.
_RATING_RANGE = f"BETWEEN {MIN_RATING} AND {MAX_RATING}"
_YEAR_RANGE = "BETWEEN 1900 AND 2100"
_MONTH_RANGE = "BETWEEN 1 AND 12"
_DAYS_IN_MONTH = (
    f"IF(publication_year {_YEAR_RANGE} AND publication_month {_MONTH_RANGE}, "
    "day(last_day(make_date(publication_year, publication_month, 1))), 31)"
)
DOMAINS = {
    "review_rating": _RATING_RANGE,
    "average_rating": _RATING_RANGE,
    "review_votes": ">= 0",
    "review_read_count": ">= 0",
    "comments_count": ">= 0",
    "rating_count": ">= 0",
    "text_review_count": ">= 0",
    "ratings_count": ">= 0",
    "num_pages": "> 0",
    "publication_year": _YEAR_RANGE,
    "publication_month": _MONTH_RANGE,
    "publication_day": f"BETWEEN 1 AND {_DAYS_IN_MONTH}",
}

# Column widths of a SQL warehouse, in UTF-8 bytes.
DEFAULT_BYTE_LIMIT = 256
BYTE_LIMITS = {"review_text": 65_535, "description": 65_535}


def find_duplicate_keys(versions: DataFrame, entity: Entity) -> DataFrame:
    """Find ids with multiple current rows. `distinct_rows` is 1 for exact duplicates and greater for conflicts.

    Duplicate ids are detected from the key and timestamp alone, and only their rows are compared in full.
    """
    version_keys = [entity.key, RECORD_TIME]
    duplicate_keys = (
        count_latest_version_rows(versions, entity.key)
        .filter("row_count > 1")
        .select(*version_keys)
    )
    variant_counts = (
        skew_join(versions, duplicate_keys, version_keys, "semi")
        .groupBy(*entity.columns)
        .count()
    )
    return variant_counts.groupBy(F.col(entity.key).alias("id"), RECORD_TIME).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def find_missing_references(versions: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find, per foreign key, the ids that current rows reference but that have no current row in the target table."""
    references, target_ids = [], {}
    for entity, targets in FOREIGN_KEYS.items():
        foreign_key_cols = [
            F.col(column).alias(f"{entity.name}.{column}") for column in targets
        ]
        latest_df = get_latest_versions(versions[entity], entity.key)
        references.append(
            latest_df.unpivot(RECORD_TIME, foreign_key_cols, "link", "missing_id")
        )
        for column, target in targets.items():
            target_df = filter_valid_versions(versions[target], target.key)
            target_ids[f"{entity.name}.{column}"] = target_df.select(
                F.col(target.key).alias("missing_id")
            )
    grouped_references = (
        union_all(references)
        .filter("missing_id IS NOT NULL")
        .groupBy("link", "missing_id")
    )
    counts = grouped_references.agg(
        F.count("*").alias("row_count"), F.min(RECORD_TIME).alias("first_seen")
    )
    return counts.join(
        union_with_label(target_ids, "link").distinct(), ["link", "missing_id"], "anti"
    )


def find_misattributed_reviews(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Count, per book and author, the current reviews whose author matches none of the book's current rows.

    Author rankings use the review's author, so these reviews are credited to the wrong person. `book_author_id`
    is the book's author, or the smallest id if its rows conflict. Books without an author are skipped.
    """
    book_authors = (
        books.filter("authors IS NOT NULL")
        .selectExpr("book_id", "authors AS author_id")
        .distinct()
    )
    grouped_reviews = reviews.dropna(subset=["book_id", "author_id"]).groupBy(
        "book_id", "author_id"
    )
    counts = grouped_reviews.agg(
        F.count("*").alias("row_count"), F.min(RECORD_TIME).alias("first_seen")
    )
    expected_authors = book_authors.groupBy("book_id").agg(
        F.min("author_id").alias("book_author_id")
    )
    return skew_join(
        counts.join(book_authors, ["book_id", "author_id"], "anti"),
        expected_authors,
        "book_id",
    )


def find_range_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Count out-of-range values per id and column. Nulls are not violations."""
    predicates = {
        column: f"NOT ({column} {DOMAINS[column]})"
        for column in entity.columns
        if column in DOMAINS
    }
    flags = df.filter(" OR ".join(predicates.values())).selectExpr(
        f"{entity.key} AS id",
        *(f"{predicate} AS {column}" for column, predicate in predicates.items()),
    )
    violations = flags.unpivot(
        "id", list(predicates), "column_name", "is_breach"
    ).filter("is_breach")
    return violations.groupBy("id", "column_name").agg(F.count("*").alias("row_count"))


def find_length_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Count values that exceed their byte limit per id and string column, and report the maximum length."""
    limits = {
        field.name: BYTE_LIMITS.get(field.name, DEFAULT_BYTE_LIMIT)
        for field in entity.stored_schema
        if field.dataType == STRING
    }
    oversized_df = df.filter(
        " OR ".join(
            f"octet_length(`{column}`) > {limit}" for column, limit in limits.items()
        )
    )
    stack_args = ", ".join(
        f"'{name}', {limit}, CAST(octet_length(`{name}`) AS BIGINT)"
        for name, limit in limits.items()
    )
    lengths = oversized_df.selectExpr(
        f"{entity.key} AS id",
        f"stack({len(limits)}, {stack_args}) AS (column_name, byte_limit, bytes)",
    )
    grouped_violations = lengths.filter("bytes > byte_limit").groupBy(
        "id", "column_name", "byte_limit"
    )
    return grouped_violations.agg(
        F.max("bytes").alias("max_bytes"), F.count("*").alias("row_count")
    )
