"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackroom.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union `dfs`, prepending a `label_column` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` across all shuffle partitions, by `keys` if given.

    Adaptive query execution (AQE) coalesces partitions by size, which limits parallelism for steps that
    emit or compute far more than they read. AQE does not override an explicit partition count.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
