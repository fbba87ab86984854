"""Tests that compare column expressions with plain Python results."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stackroom.functions.dates import ReportWindow, to_utc_instant, parse_review_date
from stackroom.functions.ratings import is_rated_above, valid_rating
from stackroom.functions.text import (
    clean_name,
    clean_review_text,
    collapse_white_space,
    region_of,
)
from tests.rows import create_df, may_datetime


def evaluate(spark, column_fn, data_type, values):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("place", column_fn("value")).collect())]


def test_collapse_white_space_matches_python_split(spark):
    texts = [
        f"{chr(code)}a{chr(code) * 2}b{chr(code)}" for code in [*range(0x3100), 0xFEFF]
    ]
    assert evaluate(spark, collapse_white_space, "string", texts) == [
        " ".join(text.split()) for text in texts
    ]


def test_clean_name_returns_null_for_blank_input(spark):
    assert evaluate(spark, clean_name, "string", ["　\t", "", None, " A  b "]) == [
        None,
        None,
        None,
        "A b",
    ]


def test_clean_review_text_removes_line_feeds_without_adding_spaces(spark):
    assert evaluate(
        spark, clean_review_text, "string", ["one\ntwo  three", "a\r\nb"]
    ) == ["onetwo three", "a b"]


def test_region_is_last_address_line(spark):
    addresses = ["1 Road\nTown\n North ", "EAST", "1 Road\n ", None]
    assert evaluate(spark, region_of, "string", addresses) == [
        "north",
        "east",
        None,
        None,
    ]


def test_parse_review_date(spark):
    expected = {
        "Mon Mar 04 09:15:00 -0700 2024": datetime(2024, 3, 4, 9, 15),
        "Sun Mar 10 02:30:00 -0800 2024": datetime(2024, 3, 10, 2, 30),
        "x feb 1 8:8:5 y 2020": datetime(2020, 2, 1, 8, 8, 5),
        " Xxx  DEC\n31\t23:59:59 UTC 1999 (edited)\nagain": datetime(
            1999, 12, 31, 23, 59, 59
        ),
        "Fri Feb 30 00:00:00 +0000 2024": None,
        "Tue Apr 9 24:00:00 -0700 2024": None,
        "Tue Apr 9 23:59:60 -0700 2024": None,
        "Tue April 9 10:00:00 -0700 2024": None,
        "Tue Abc 9 10:00:00 -0700 2024": None,
        "Tue Apr 9 10:00 -0700 2024": None,
        "Tue Apr 9 10:00:00 -0700 20245": None,
        "Tue Apr 9 10:00:00": None,
        "2024-04-19 01:16:18": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, parse_review_date, "string", expected) == list(
        expected.values()
    )


def test_to_utc_instant_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30, 0, 500_000),
    ]
    micros = evaluate(
        spark,
        lambda column: F.unix_micros(to_utc_instant(column)),
        "timestamp_ntz",
        timestamps,
    )
    assert micros == [
        ts.replace(tzinfo=timezone.utc).timestamp() * 1e6 for ts in timestamps
    ]


def test_report_window_excludes_both_bounds(spark):
    timestamps = [
        may_datetime(1),
        may_datetime(1, 0, 0, 0, 1),
        may_datetime(30, 23, 59, 59, 999_999),
        may_datetime(31),
    ]
    assert evaluate(
        spark,
        ReportWindow(may_datetime(1), may_datetime(31)).contains,
        "timestamp_ntz",
        timestamps,
    ) == [False, True, True, False]


def test_report_window_rejects_end_before_start():
    with pytest.raises(ValueError, match="must start before"):
        ReportWindow(may_datetime(2), may_datetime(1))


def test_nan_is_neither_a_valid_nor_a_high_rating(spark):
    ratings = [0.0, 3.5, 5.0, 5.01, math.nan, None]
    assert evaluate(spark, valid_rating, "double", ratings) == [
        0.0,
        3.5,
        5.0,
        None,
        None,
        None,
    ]
    high_flags = evaluate(spark, is_rated_above, "double", ratings)
    assert [rating for rating, is_high in zip(ratings, high_flags) if is_high] == [
        5.0,
        5.01,
    ]
