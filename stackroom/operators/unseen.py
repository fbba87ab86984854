"""Select each user's top-N unseen books from the ranked lists that they follow.

Followers are never joined to whole lists. If a user has seen `k` books on a list, their top `n`
unseen books are within its first `n + k` positions, so only those positions are fetched.

Throughout, `follows` contains distinct (`user_id`, `list_id`) pairs and `seen` distinct (`user_id`, `book_id`) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute
from stackroom.operators.joins import skew_join
from stackroom.operators.ranking import top_n_per_group
from stackroom.operators.sequences import position, scan_groups

POSITIONS_PER_ROW = 1024

_FOLLOWER_KEYS = ["user_id", "list_id"]


def rank_list_entries(entries: DataFrame) -> DataFrame:
    """Add a 1-based `place` to distinct (`list_id`, `book_id`) rows, by descending `score`, then ascending id."""
    with_sort_key = entries.withColumn("descent", -F.col("score"))
    return scan_groups(
        with_sort_key, ["list_id"], ["descent", "book_id"], place=position()
    ).drop("descent")


def with_seen_counts(
    follows: DataFrame, lists: DataFrame, seen: DataFrame
) -> DataFrame:
    """Count each follower's seen books per list as `seen_count`. Intended for books that appear on few lists."""
    seen_entries = skew_join(seen, lists.select("book_id", "list_id"), "book_id")
    flagged = follows.selectExpr(*_FOLLOWER_KEYS, "false AS is_seen").union(
        seen_entries.selectExpr(*_FOLLOWER_KEYS, "true")
    )
    counts = flagged.groupBy(*_FOLLOWER_KEYS).agg(
        F.count_if("is_seen").alias("seen_count"), F.count("*").alias("marks")
    )
    return counts.filter("marks > seen_count").drop("marks")


def top_n_unseen(
    follows: DataFrame, lists: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unseen books as `user_id`, `rank`, `book_id`, `score`.

    Books are ranked by descending score, then ascending id. A book on several lists takes its highest score.
    `follows` needs a `seen_count`, which may be an overestimate but not an underestimate. In `lists`,
    scores must not increase with `place`.
    """
    depths = follows.selectExpr(*_FOLLOWER_KEYS, f"seen_count + {n} AS depth")
    chunk_starts = depths.selectExpr(
        "*", f"explode(sequence(1, depth, {POSITIONS_PER_ROW})) AS start"
    )
    positions = repartition_for_compute(
        chunk_starts, *_FOLLOWER_KEYS, "start"
    ).selectExpr(
        *_FOLLOWER_KEYS,
        f"explode(sequence(start, least(depth, start + {POSITIONS_PER_ROW - 1}))) AS place",
    )
    candidates = skew_join(positions, lists, ["list_id", "place"])
    scored = candidates.groupBy("user_id", "book_id").agg(F.max("score").alias("score"))
    unseen = scored.join(seen, ["user_id", "book_id"], "anti")
    return top_n_per_group(unseen, "user_id", [F.desc("score"), "book_id"], n)
