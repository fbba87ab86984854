"""Generate a small synthetic archive with far more edge cases than real source data.

It covers nulls, ties, duplicates, one hot key per ID column, negative IDs, NaN, text that needs
CSV escaping, timestamps on window boundaries, and timestamps in a daylight saving gap.
"""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stackroom.entities import (
    BOOLEAN,
    DATE,
    DOUBLE,
    ENTITIES,
    RECORD_TIME,
    STRING,
    Entity,
    extend_schema,
)
from stackroom.sources.archive import LANDING_FILES_SCHEMA

TEXTS = (
    "",
    " ",
    "plain",
    "Plain ",
    " padded  twice ",
    'a "quoted", listed thing',
    '"',
    "back\\slash\\",
    "two\nlines",
    "street\r\ntown\n North ",
    "ends in a break\n",
    "lone\rreturn",
    "　wide and\x1cnarrow​\x85",
    "#hash",
    "NULL",
    "书 📚",
    "é" * 129,
)
DATE_TEXTS = (
    "Mon Mar 04 09:15:00 -0700 2024",
    "Sun Mar 10 02:30:00 -0800 2024",
    "Tue feb 1 8:8:5 +0000 2022",
    " Xxx  DEC　31\t23:59:59 UTC 2023 (edited)",
    "Thu Feb 29 00:00:00 +0530 2024",
    "Wed Feb 29 00:00:00 +0530 2023",
    "Tue Apr 9 24:00:00 -0700 2024",
    "Tue Foo 9 10:00:00 -0700 2024",
    "Sun Oct 15 10:28:35",
    "2024-04-19 01:16:18",
    " ",
    "",
)
RATINGS = (
    0.0,
    0.5,
    1.0,
    2.0,
    2.5,
    3.5,
    3.75,
    4.0,
    4.25,
    4.5,
    5.0,
    5.0,
    -1.0,
    10.0,
    math.nan,
)
INTEGERS = (-1, 0, 1, 2, 12, 13, 29, 30, 31, 1899, 2000, 2023, 2101)
TIMESTAMPS = tuple(
    datetime(2024, *parts)
    for parts in (
        (3, 10, 2, 30),
        (4, 1),
        (4, 20),
        (5, 1),
        (5, 5, 23, 45),
        (5, 7),
        (5, 14),
        (5, 20),
        (5, 31),
        (6, 30),
    )
)
OFFSETS = tuple(
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 30, 60, 1440)
    for micros in (-1, 0, 0, 1)
)
DELAYS = (0, 0, 0, 0, 1, 7, 7, 8, 40, -1)
ID_COUNTS = {
    "review_id": 700,
    "user_id": 40,
    "book_id": 30,
    "author_id": 14,
    "authors": 14,
}
ROW_COUNTS = {"authors": 60, "reviews": 1200, "books": 120, "users": 150}
UNRECOGNIZED_FILE_NAMES = (
    "Reviews.csv",
    "book.csv.bak",
    " user.csv",
    "_SUCCESS",
    "a/b:c%20 +é.csv",
    "..",
    "",
    "reviews.csv.gz",
)


def write_edge_case_archive(directory: Path, seed: int = 5) -> str:
    rng = random.Random(seed)
    for entity in ENTITIES:
        _write(
            directory,
            f"raw_{entity.name}",
            entity.schema,
            _rows(rng, entity.schema, ROW_COUNTS[entity.name]),
        )
    fields = {
        field.name: field
        for entity in ENTITIES
        for field in entity.schema
        if field.name != "authors"
    }
    feed_schema = StructType(list(fields.values()))
    _write(directory, "review_feed", feed_schema, _rows(rng, feed_schema, 80))

    files = [
        (entity.file_name, _random_csv_text(rng, entity, size))
        for entity in ENTITIES
        for size in (0, 9, 25, 40)
    ]
    files += [(entity.file_name, "") for entity in ENTITIES] + [
        (name, "stray") for name in UNRECOGNIZED_FILE_NAMES
    ]
    rows = [
        {
            "file_id": index - 3,
            "batch_date": date(2024, 5, rng.randint(1, 4)),
            "file_name": name,
            "content": text,
        }
        for index, (name, text) in enumerate(files)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDING_FILES_SCHEMA)),
        directory / "landing_files.parquet",
    )
    return str(directory)


def write_empty_archive(directory: Path) -> str:
    """Write the same tables as the edge-case archive, with no rows."""
    for file in Path(write_edge_case_archive(directory)).iterdir():
        pq.write_table(pq.read_schema(file).empty_table(), file)
    return str(directory)


def _write(directory: Path, table: str, schema: StructType, rows: list[dict]) -> None:
    arrow_schema = to_arrow_schema(extend_schema(schema, batch_date=DATE))
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema), directory / f"{table}.parquet"
    )


def _rows(rng: random.Random, schema: StructType, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        is_duplicate = rows and rng.random() < 0.1
        row = (
            dict(rng.choice(rows))
            if is_duplicate
            else {field.name: _random_value(rng, field) for field in schema}
        )
        row["batch_date"] = (row[RECORD_TIME] or TIMESTAMPS[1]).date() + timedelta(
            days=rng.choice(DELAYS)
        )
        rows.append(row)
    return rows


def _random_value(rng: random.Random, field: StructField) -> object:
    if rng.random() < 0.07:
        return None
    if field.name in ID_COUNTS:
        return 1 if rng.random() < 1 / 3 else rng.randrange(-2, ID_COUNTS[field.name])
    if field.name == RECORD_TIME:
        return rng.choice(TIMESTAMPS) + rng.choice(OFFSETS)
    if field.name.endswith("_date"):
        return rng.choice(DATE_TEXTS)
    return rng.choice(
        {STRING: TEXTS, DOUBLE: RATINGS, BOOLEAN: (True, False)}.get(
            field.dataType, INTEGERS
        )
    )


def _random_csv_text(rng: random.Random, entity: Entity, n_records: int) -> str:
    """Generate CSV text with mixed line endings and quoting, blank lines, and some malformed records."""
    lines = [entity.columns]
    for row in _rows(rng, entity.schema, n_records):
        fields = [
            "" if row[column] is None else str(row[column]) for column in entity.columns
        ]
        corruption_draw = rng.random()
        if corruption_draw < 0.1:
            fields = rng.choice([fields[:-1], fields[:2], [*fields, ""]])
        elif corruption_draw < 0.3:
            invalid_values = (
                "12k",
                "+1",
                " 1",
                "1.0",
                "1f",
                "9" * 20,
                "40000",
                "maybe",
                "2024-13-01 00:00:00",
                "2024-05-01",
            )
            fields[rng.randrange(len(fields))] = rng.choice(invalid_values)
        lines.append(fields)
    text = rng.choice(["", "﻿"]) + rng.choice(["", "\r\n"])
    for fields in lines:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text += line.getvalue().removesuffix("\r\n") + rng.choice(
            ["\n", "\r\n", "\n\n", "\r\n\r\n"]
        )
    return rng.choice([text, text.rstrip("\r\n")])
