"""Backfill a streaming job by replaying archived rows in delivery order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.entities import BATCH_DATE
from stackroom.frames import union_all
from stackroom.scratch import Workspace
from stackroom.session import preferring
from stackroom.storage.files import Folder
from stackroom.streaming.job import StreamJob

DEFAULT_REPLAY_STEPS = 3


def replay_step(dfs: list[DataFrame], steps: int) -> Column:
    """Return each row's zero-based replay step, splitting the batch date range of `dfs` into equal intervals."""
    dates_df = union_all(df.select(BATCH_DATE) for df in dfs)
    min_date, max_date = dates_df.agg(F.min(BATCH_DATE), F.max(BATCH_DATE)).first()
    if min_date is None:
        return F.lit(0)
    return F.expr(
        f"datediff({BATCH_DATE}, DATE '{min_date}') * {steps} DIV {(max_date - min_date).days + 1}"
    )


def replay(
    job: StreamJob, *dfs: DataFrame, steps: int = DEFAULT_REPLAY_STEPS
) -> DataFrame:
    """Replay `dfs` as file streams through a new job, restarting it for each step, and return its result.

    Every trigger commits every state partition, so use one shuffle partition per core unless the session sets a count.
    """
    step_expr = replay_step(list(dfs), steps)
    with Workspace(job.spark) as workspace:
        sources = [ReplaySource(df, step_expr, workspace.new_path()) for df in dfs]
        with preferring(
            job.spark,
            {
                "spark.sql.shuffle.partitions": str(
                    job.spark.sparkContext.defaultParallelism
                )
            },
        ):
            for step in range(steps):
                for source in sources:
                    source.deliver(step)
                job.run_available(*(source.stream() for source in sources))
    return job.result()


class ReplaySource:
    """A file stream source that delivers a DataFrame's rows step by step. All steps are staged up front in one pass."""

    def __init__(self, df: DataFrame, step_expr: Column, path: str) -> None:
        self._rows = df
        self._folder = Folder(df.sparkSession, path)
        df.withColumn("step", step_expr).write.partitionBy("step").parquet(
            self._folder.child("waiting")
        )

    def stream(self) -> DataFrame:
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            self._folder.child("arrived")
        )

    def deliver(self, step: int) -> None:
        """Move a step's files into the watched directory. An empty step writes an empty file to force a micro-batch."""
        if self._folder.exists(f"waiting/step={step}"):
            self._folder.move(f"waiting/step={step}", f"arrived/{step}")
        else:
            self._rows.limit(0).write.parquet(self._folder.child(f"arrived/{step}"))
