"""Fault-tolerance tests for multi-step jobs, simulating executor loss between steps."""

import pytest

from stackroom.crosscheck import build_statements
from stackroom.queries import all_queries
from stackroom.scratch import Workspace
from tests.comparison import assert_matches_sql


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss by removing all shuffle outputs and cached blocks after each intermediate table write."""
    java_context = spark.sparkContext._jsc
    write_table = Workspace.table
    written_tables = []

    def write_and_simulate_executor_loss(workspace, df):
        table_df = write_table(workspace, df)
        block_manager = java_context.sc().env().blockManager()
        java_context.sc().env().mapOutputTracker().removeOutputsOnHost(
            block_manager.blockManagerId().host()
        )
        for rdd_id in list(java_context.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)
        written_tables.append(table_df)
        return table_df

    monkeypatch.setattr(Workspace, "table", write_and_simulate_executor_loss)
    return written_tables


@pytest.mark.parametrize("name", ["merge_reviews_newest_wins"])
def test_results_are_unchanged_after_executor_loss(
    spark, awkward_archive, losses, name
):
    result_df = all_queries()[name](spark, awkward_archive)
    assert len(losses) > 1
    assert_matches_sql(result_df, build_statements()[name], awkward_archive)
