"""Top-N ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with the group column and a 1-based `rank` as the first columns.

    Spark applies the limit in every map task before the shuffle, so even the largest group shuffles
    only `n` rows per task. This applies for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [column for column in df.columns if column != group_col]
    return df.select(group_col, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= n
    )


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows with a leading 1-based `rank`. Only those rows are ranked in a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")
