"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, protects it from executor loss, and gives the planner its real size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from stackroom.session import preferring
from stackroom.storage.files import Folder

Arguments = ParamSpec("Arguments")

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_job_workspace: ContextVar[Workspace | None] = ContextVar("job_workspace", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stackroom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_application_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def intermediate_path(spark: SparkSession) -> str:
    """Return a new path scoped to the running `self_contained` job, or to the application if there is none."""
    workspace = _job_workspace.get()
    return workspace.new_path() if workspace else scratch_path(spark, "table")


def materialize(df: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write `df` to a new Parquet directory with `options` and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = path or intermediate_path(spark)
    with preferring(spark, _SHUFFLE_CLEANUP_SETTINGS if _job_workspace.get() else {}):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def self_contained(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to run eagerly and keep only its materialized result.

    The job's first argument must be a SparkSession or a DataFrame. Intermediate tables are deleted when the job ends,
    and each table's shuffle files are cleaned up as soon as it is written.
    """

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        spark_or_df = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, (SparkSession, DataFrame))
        )
        spark = (
            spark_or_df
            if isinstance(spark_or_df, SparkSession)
            else spark_or_df.sparkSession
        )
        result_path = intermediate_path(spark)
        with Workspace(spark) as workspace:
            token = _job_workspace.set(workspace)
            try:
                return materialize(job(*args, **kwargs), result_path)
            finally:
                _job_workspace.reset(token)

    return wrapper


class Workspace:
    """Context manager that cleans up intermediate tables and cached DataFrames on exit.

    Results needed after the `with` block must be written elsewhere before it ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        parent = Folder(spark, _application_root(spark))
        self._folder = Folder(spark, parent.child(parent.new_child("work")))
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        self._folder.create()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for df in self._cached:
            df.unpersist()
        self._folder.discard()

    def new_path(self) -> str:
        return self._folder.child(uuid.uuid4().hex)

    def table(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.new_path())

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` on the executors. Unlike writing a table, caching preserves partitioning."""
        self._cached.append(df.persist())
        return df


def _application_root(spark: SparkSession) -> str:
    return (
        f"{shared_root(spark).rstrip('/')}/stackroom-{spark.sparkContext.applicationId}"
    )
