"""Mine frequent itemsets up to a given size, using pattern growth over projected baskets.

Each row holds a frequent `prefix` and the `tail` of a basket's remaining items. Each level counts
single-item extensions and prunes the tails to the frequent ones. Unlike Spark's FPGrowth, this
stops at a maximum itemset size and builds no FP-tree that must fit in a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute, union_all
from stackroom.operators.joins import skew_join
from stackroom.scratch import Workspace, materialize


def find_frequent_itemsets(
    links: DataFrame, member_col: str, item_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted `items` and `count` of itemsets of size 2 to `max_size` with at least `min_count` members.

    `links` must contain distinct, non-null pairs. Baskets contain only frequent items, so no basket
    is longer than the number of links divided by `min_count`. If `min_count` is a fixed fraction of
    the member count, that bound does not grow with the data.
    """
    support = links.groupBy(item_col).count().filter(F.col("count") >= min_count)
    # Sort rare items first, so the most common prefixes have the shortest tails.
    rarest_first = F.sort_array(F.collect_list(F.struct("count", item_col)))[item_col]
    by_member = repartition_for_compute(
        skew_join(links, support, item_col), member_col
    ).groupBy(member_col)
    empty_prefix = F.array().cast(
        f"array<{links.schema[item_col].dataType.simpleString()}>"
    )
    baskets = by_member.agg(rarest_first.alias("tail")).select(
        empty_prefix.alias("prefix"), "tail"
    )

    levels = []
    with Workspace(links.sparkSession) as workspace:
        for _ in range(2, max_size + 1):
            projected = _extend_prefixes(
                workspace.table(baskets.filter("size(tail) > 1"))
            )
            counts = (
                projected.selectExpr("prefix", "explode(tail) AS next")
                .groupBy("prefix", "next")
                .count()
            )
            frequent = materialize(counts.filter(F.col("count") >= min_count))
            levels.append(frequent)
            extensions = frequent.groupBy("prefix").agg(
                F.collect_list("next").alias("allowed")
            )
            extendable = skew_join(
                projected, extensions.filter("size(allowed) > 1"), "prefix"
            )
            baskets = extendable.select(
                "prefix", F.array_intersect("tail", "allowed").alias("tail")
            )
    return union_all(levels).selectExpr(
        "sort_array(array_append(prefix, next)) AS items", "count"
    )


def _extend_prefixes(baskets: DataFrame) -> DataFrame:
    """Emit a row per tail item except the last, appending it to the prefix and keeping later items as the tail."""
    exploded = baskets.selectExpr(
        "*", "posexplode(slice(tail, 1, size(tail) - 1)) AS (place, item)"
    )
    return exploded.selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(tail, place + 2, size(tail)) AS tail",
    )
