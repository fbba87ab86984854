"""SparkSession setup and configuration tuned for the project's jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    Results do not depend on these settings, so jobs can also run on any other session.
    """
    builder = SparkSession.builder.appName("stackroom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that the user has not explicitly set on the session.

    Overrides are reference counted: concurrent jobs share a setting, and the last one to finish unsets it.
    """
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def parallel_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to list an input directory tree in one job, with one task per core.

    By default, Spark uses one task per directory, and one job per subtree unless the root has over 32 subdirectories.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
    }
    return preferring(spark, settings)
