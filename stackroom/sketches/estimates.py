"""Approximate distinct counts, quantiles and heavy hitters. Tasks shuffle sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stackroom.entities import BIGINT, DATE, RECORD_TIME, build_schema
from stackroom.functions.dates import cast_to_date
from stackroom.functions.ratings import is_valid_rating
from stackroom.storage.table import Table

# HyperLogLog with 2^k registers has a relative standard error of about 1.04 / sqrt(2^k): 1.1% and 0.4% here.
AUTHOR_SKETCH_BITS = 13
DAY_SKETCH_BITS = 16


def estimate_readers_per_author(reviews: DataFrame) -> DataFrame:
    """Return each author's exact row count and approximate distinct reader count."""
    sketch = F.hll_sketch_agg("user_id", AUTHOR_SKETCH_BITS)
    by_author = reviews.dropna(subset=["author_id", "user_id"]).groupBy("author_id")
    return by_author.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(sketch).alias("reader_estimate"),
    )


def estimate_rating_quantiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate rating percentiles (`p10`, `p50`, etc.) per author, with a relative rank error up to `rank_error`."""
    quantiles = F.percentile_approx(
        "review_rating", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    by_author = reviews.filter(
        F.col("author_id").isNotNull() & is_valid_rating()
    ).groupBy("author_id")
    quantile_cols = (quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles))
    return by_author.agg(F.count("*").alias("rated_count"), *quantile_cols)


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find every non-null key with at least `min_share` of the rows, in a single pass.

    Keys below `min_share - max_error` are never returned. A frequent-items sketch with `m` counters has an error
    of at most 3.5 / m of the row count. The sketch is sized for half of `max_error`, and the threshold is set
    midway between the two bounds.
    """
    threshold = min_share - max_error / 2
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_keys = math.ceil(1 / (min_share - max_error))
    summary = df.filter(F.col(key).isNotNull()).selectExpr(
        f"approx_top_k({key}, {max_keys}, {max(num_counters, max_keys)}) AS leaders",
        "count(*) AS total_rows",
    )
    top_keys = summary.selectExpr(
        f"inline(leaders) AS ({key}, row_estimate)", "total_rows"
    )
    return top_keys.filter(F.col("row_estimate") >= threshold * F.col("total_rows"))


class DailyReaderSketches:
    """Stored HyperLogLog sketches of daily readers. Longer periods are estimated without rescanning reviews."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, build_schema(day=DATE, row_count=BIGINT, readers=BinaryType())
        )

    def add(self, reviews: DataFrame, batch_id: int | None = None) -> None:
        """Merge reviews into the daily sketches. Idempotent per `batch_id`, and supports late-arriving rows."""
        if self.table.has_applied(batch_id):
            return
        by_day = reviews.dropna(subset=["user_id", RECORD_TIME]).groupBy(
            cast_to_date(RECORD_TIME).alias("day")
        )
        new_sketches = by_day.agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", DAY_SKETCH_BITS).alias("readers"),
        )
        sketches_by_day = self.table.read().unionByName(new_sketches).groupBy("day")
        self.table.overwrite(
            sketches_by_day.agg(
                F.sum("row_count").alias("row_count"),
                F.hll_union_agg("readers").alias("readers"),
            ),
            sequence=batch_id,
        )

    def active_readers(self, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
        """Return each stored day's row count and estimated distinct readers over each trailing window."""
        exploded = self.table.read().withColumn(
            "age", F.explode(F.lit(list(range(max(window_days)))))
        )
        estimates = (
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(readers) FILTER (WHERE age < {days})) AS readers_{days}d"
            )
            for days in window_days
        )
        by_window_end = exploded.groupBy(F.date_add("day", F.col("age")).alias("day"))
        daily_row_count = F.expr("sum(row_count) FILTER (WHERE age = 0) AS row_count")
        return by_window_end.agg(daily_row_count, *estimates).filter("row_count > 0")
