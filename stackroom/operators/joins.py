"""An equi-join whose skewed partitions can always be split by adaptive query execution (AQE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to `lookup`. `how` is inner, left, semi or anti.

    Returns the same rows as `df.join(lookup, on, how)`. Null keys never match.

    AQE splits a skewed partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join no longer qualifies once `lookup` is
    aggregated by the join key or the result is grouped by it. A null-safe join is partitioned by
    derived expressions that no adjacent operator shares, so both conditions hold. No broadcast is
    forced: Spark still chooses a broadcast join when one side is small enough.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be split on its left side")
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in join_keys)
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    if how in ("inner", "semi"):
        df = df.filter(keys_not_null)
    aliased_lookup = lookup.filter(keys_not_null).withColumnsRenamed(aliases)
    return df.join(aliased_lookup, F.expr(join_condition), how).drop(*aliases.values())
