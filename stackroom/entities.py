"""The four warehouse entities and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RECORD_TIME = "record_create_timestamp"
BATCH_DATE = "batch_date"

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


@dataclass(frozen=True)
class Entity:
    """A warehouse record type. Each row is one version of a record, and the first column is its key.

    `schema` describes the source file. Whitespace in `name_columns` is normalized on load into
    the warehouse, and `date_columns` arrive as strings and are stored as timestamps.
    """

    name: str
    file_name: str
    schema: StructType = field(compare=False, repr=False)
    name_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.schema[0].name

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> StructType:
        """The schema used in the processed zone and downstream."""
        return build_schema(
            **{
                c.name: TIMESTAMP if c.name in self.date_columns else c.dataType
                for c in self.schema
            }
        )


# File names, column names and column order of the four source files.
AUTHORS = Entity(
    "authors",
    "author.csv",
    build_schema(
        author_id=BIGINT,
        name=STRING,
        role=STRING,
        profile_url=STRING,
        average_rating=DOUBLE,
        rating_count=INT,
        text_review_count=INT,
        record_create_timestamp=TIMESTAMP,
    ),
    name_columns=("name",),
)

REVIEWS = Entity(
    "reviews",
    "reviews.csv",
    build_schema(
        review_id=BIGINT,
        user_id=BIGINT,
        book_id=BIGINT,
        author_id=BIGINT,
        review_text=STRING,
        review_rating=DOUBLE,
        review_votes=INT,
        spoiler_flag=BOOLEAN,
        spoiler_state=STRING,
        review_added_date=STRING,
        review_updated_date=STRING,
        review_read_count=INT,
        comments_count=INT,
        review_url=STRING,
        record_create_timestamp=TIMESTAMP,
    ),
    date_columns=("review_added_date", "review_updated_date"),
)

BOOKS = Entity(
    "books",
    "book.csv",
    build_schema(
        book_id=BIGINT,
        title=STRING,
        title_without_series=STRING,
        image_url=STRING,
        book_url=STRING,
        num_pages=INT,
        format=STRING,
        edition_information=STRING,
        publisher=STRING,
        publication_day=SMALLINT,
        publication_year=SMALLINT,
        publication_month=SMALLINT,
        average_rating=DOUBLE,
        ratings_count=INT,
        description=STRING,
        authors=BIGINT,
        published=SMALLINT,
        record_create_timestamp=TIMESTAMP,
    ),
)

USERS = Entity(
    "users",
    "user.csv",
    build_schema(
        user_id=BIGINT,
        user_name=STRING,
        user_display_name=STRING,
        location=STRING,
        profile_link=STRING,
        uri=STRING,
        user_image_url=STRING,
        small_image_url=STRING,
        has_image=BOOLEAN,
        record_create_timestamp=TIMESTAMP,
    ),
)

ENTITIES = (AUTHORS, REVIEWS, BOOKS, USERS)
