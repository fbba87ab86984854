"""Check each query's output against its declared schema, and its rows against DuckDB where reference SQL exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stackroom.crosscheck import build_statements
from stackroom.quality.gate import EmptyTableError
from stackroom.queries import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = build_statements()
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
GATED = ("daily_warehouse_run", "feed_to_warehouse")
CASES = [
    *(
        (name, archive)
        for name in sorted(STATEMENTS)
        for archive in ("medium_archive", "awkward_archive")
    ),
    *((name, "empty_archive") for name in sorted(QUERIES) if name not in GATED),
]


def compare(spark, name, data_dir):
    """Assert that a query returns the expected schema and rows.

    Queries without reference SQL are run here only on the empty archive and must return no rows.
    """
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit the selected cases to a thread pool ahead of their tests and yield the futures.

    The cases run concurrently because Spark jobs this small leave most cores idle.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["archive"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, archive): pool.submit(
            compare, spark, name, request.getfixturevalue(archive)
        )
        for name, archive in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", GATED)
def test_quality_gate_fails_on_empty_archive(spark, empty_archive, name):
    with pytest.raises(EmptyTableError, match="authors"):
        QUERIES[name](spark, empty_archive)
