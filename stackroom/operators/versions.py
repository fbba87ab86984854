"""Select the latest version of versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.entities import RECORD_TIME

# One salt per bit of a BIGINT.
_NUM_SALTS = 64


def filter_valid_versions(
    df: DataFrame, *keys: str, time: str = RECORD_TIME
) -> DataFrame:
    """Return the rows whose keys and timestamp are all non-null."""
    return df.filter(
        " AND ".join(f"`{column}` IS NOT NULL" for column in (*keys, time))
    )


def get_latest_versions(df: DataFrame, key: str, time: str = RECORD_TIME) -> DataFrame:
    """Return all rows at the latest non-null timestamp of each non-null key, including ties and duplicates.

    A narrow, pre-aggregated scan finds the keys that occur more than once, and an anti join drops their
    older rows. Most keys occur only once, so that side of the join is small.

    The join is salted by timestamp, which spreads the versions of a hot key over many tasks. A bitmask
    tracks the salts used by each key, so the key is replicated only for those. Unlike a ranking window, a
    join also lets adaptive query execution split a skewed partition of identical rows.
    """
    valid_df = filter_valid_versions(df, key, time=time)
    salt = f"pmod(hash(`{time}`), {_NUM_SALTS})"
    key_stats = valid_df.groupBy(F.expr(f"`{key}` AS _key")).agg(
        F.expr("count(*) AS _rows"),
        F.expr(f"max(`{time}`) AS _newest"),
        F.expr(f"bit_or(shiftleft(1L, {salt})) AS _used_salts"),
    )
    duplicate_keys = (
        key_stats.filter("_rows > 1")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS _salt")
        .filter("bit_get(_used_salts, _salt) = 1")
    )
    return valid_df.join(
        duplicate_keys,
        F.expr(f"`{key}` = _key AND {salt} = _salt AND `{time}` < _newest"),
        "anti",
    )


def count_latest_version_rows(
    df: DataFrame, *keys: str, time: str = RECORD_TIME
) -> DataFrame:
    """Return one row per non-null key with its latest timestamp and the `row_count` at that timestamp."""
    version_counts = (
        filter_valid_versions(df, *keys, time=time).groupBy(*keys, time).count()
    )
    return version_counts.groupBy(*keys).agg(
        F.max(time).alias(time), F.max_by("count", time).alias("row_count")
    )
