"""Collect Spark input and shuffle metrics for a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with `read_rows`, `shuffled_bytes` and `shuffled_rows` for the block's jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    stages = []
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # In long sessions the status store evicts skipped stages first, even recent ones. They did no work, so ignore them.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    completed_count = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert completed_count == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    ), "Spark forgot a stage that ran"
    for stage in stages:
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
        )
        metrics.update(read_rows=stage.inputRecords())
