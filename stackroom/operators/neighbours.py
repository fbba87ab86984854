"""Find each item's top-N neighbours by shared members, without shuffling all item pairs.

Items are hash-partitioned into buckets, and a member's basket is sent once to each bucket that contains one of its
items. Each bucket can then count co-occurrences and select the top N for its items within a single stage. Two skewed
cases need an extra step, and their counts remain exact:

- An item with too many members for one task is spread across all buckets, and its partial counts are summed.
- An item's highest-degree members are excluded from candidate generation and only looked up, as in `cooccurrence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute
from stackroom.functions.ratings import round_for_comparison
from stackroom.operators.joins import skew_join
from stackroom.operators.ranking import top_n_per_group
from stackroom.scratch import materialize
from stackroom.session import shuffle_partitions

HUGE_FROM_LINKS = 10_000

_CHUNK_SIZE = 256


def find_nearest_neighbours(
    links: DataFrame,
    member_col: str,
    item_col: str,
    min_shared: int,
    n: int,
    weight: Column,
    skew_threshold: int = HUGE_FROM_LINKS,
) -> DataFrame:
    """Return each item's top `n` neighbours by `product`, among items sharing at least `min_shared` members.

    `other` is the neighbour, `rank` its position, `shared` the number of common members, and `product` the dot product
    of the two items' weights. Ties are broken by the smaller neighbour id. `links` must contain distinct, non-null
    (member, item) pairs. An item or member with more than `skew_threshold` links is handled as a hot key.
    """
    links = links.select(
        F.col(member_col).alias("member"),
        F.col(item_col).alias("item"),
        weight.alias("weight"),
    )
    eligible_items = (
        links.groupBy("item")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") >= min_shared)
    )
    links = materialize(skew_join(links, eligible_items, "item"))
    hot_members = materialize(
        links.groupBy("member")
        .agg(F.count("*").alias("items"))
        .filter(F.col("items") > skew_threshold)
    )
    num_buckets = shuffle_partitions(links.sparkSession)
    if hot_members.isEmpty():
        baskets = _build_whole_baskets(
            _assign_buckets(
                links.withColumn("has_aside", F.lit(False)), num_buckets, skew_threshold
            )
        )
        pair_counts = _count_in_buckets(baskets, num_buckets, min_shared, n)
    else:
        hot_links = materialize(skew_join(links, hot_members, "member"))
        deferred_links = top_n_per_group(
            hot_links, "item", [F.desc("items"), "member"], min_shared - 1
        )
        deferred_flags = deferred_links.selectExpr(
            "item", "true AS has_aside"
        ).distinct()
        regular_links = skew_join(
            skew_join(links, hot_members, "member", "anti"),
            deferred_flags,
            "item",
            "left",
        )
        candidate_links = skew_join(
            hot_links.join(deferred_links, ["item", "member"], "anti"),
            deferred_flags,
            "item",
            "left",
        )
        baskets = _build_whole_baskets(
            _assign_buckets(regular_links, num_buckets, skew_threshold)
        )
        baskets = baskets.unionByName(
            _build_chunked_baskets(
                hot_links,
                _assign_buckets(candidate_links, num_buckets, skew_threshold),
                num_buckets,
            )
        )
        pair_counts = _complete_candidate_counts(
            _count_in_buckets(baskets, num_buckets, min_shared, n),
            deferred_links,
            hot_links,
        )
    return top_n_per_group(
        pair_counts.filter(F.col("shared") >= min_shared),
        "item",
        _similarity_order(),
        n,
    )


def _assign_buckets(
    links: DataFrame, num_buckets: int, skew_threshold: int
) -> DataFrame:
    """Assign each link a `bucket`, and set `is_open` if its item's per-bucket counts will only be partial."""
    return links.selectExpr(
        "*",
        f"pmod(hash(IF(members > {skew_threshold}, member, item)), {num_buckets}) AS bucket",
        f"members > {skew_threshold} OR has_aside IS TRUE AS is_open",
    )


def _build_whole_baskets(links: DataFrame) -> DataFrame:
    """Build baskets that fit in one row. Each bucket's `owners` are filtered from the basket, which avoids a join."""
    basket_expr = F.expr(
        "sort_array(collect_list(struct(item, weight, is_open, bucket))) AS basket"
    )
    baskets = (
        repartition_for_compute(links, "member").groupBy("member").agg(basket_expr)
    )
    replicated = baskets.selectExpr(
        "basket", "explode(array_distinct(basket.bucket)) AS bucket"
    )
    bucket_items = F.filter("basket", lambda entry: entry["bucket"] == F.col("bucket"))
    return _pack_baskets(
        replicated.withColumn(
            "owners",
            F.transform(bucket_items, lambda entry: entry.dropFields("bucket")),
        )
    )


def _build_chunked_baskets(
    links: DataFrame, candidate_links: DataFrame, num_buckets: int
) -> DataFrame:
    """Build baskets of any size in chunks, joining each chunk to each part of a bucket's `owners`."""
    baskets = links.groupBy(
        "member", F.expr(f"pmod(xxhash64(item), ceil(items / {_CHUNK_SIZE})) AS chunk")
    ).agg(F.expr("collect_list(struct(item, weight)) AS basket"))
    bucket_items = candidate_links.groupBy(
        "member",
        "bucket",
        F.expr(
            f"pmod(xxhash64(item), ceil(items / {_CHUNK_SIZE * num_buckets})) AS part"
        ),
    ).agg(F.expr("collect_list(struct(item, weight, is_open)) AS owners"))
    return _pack_baskets(skew_join(bucket_items, baskets, "member"))


def _pack_baskets(df: DataFrame) -> DataFrame:
    """Convert each basket to two flat arrays, which shuffle fewer bytes than an array of structs."""
    return df.selectExpr(
        "bucket", "owners", "basket.item AS others", "basket.weight AS other_weights"
    )


def _count_in_buckets(
    baskets: DataFrame, num_buckets: int, min_shared: int, n: int
) -> DataFrame:
    pairs = baskets.repartitionById(num_buckets, "bucket").selectExpr(
        "*", "inline(owners)"
    )
    pairs = pairs.selectExpr(
        "*", "inline(arrays_zip(others, other_weights)) AS (other, other_weight)"
    )
    counts = (
        pairs.filter("item != other")
        .groupBy("bucket", "item", "is_open", "other")
        .agg(
            F.count("*").alias("shared"),
            F.expr("sum(weight * other_weight) AS product"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket", "item").orderBy(*_similarity_order())
    )
    ranked = counts.filter(f"is_open OR shared >= {min_shared}").withColumn(
        "rank", rank
    )
    candidates = ranked.filter(f"is_open OR rank <= {n}")
    return candidates.groupBy("item", "other").agg(
        F.sum("shared").alias("shared"), F.sum("product").alias("product")
    )


def _complete_candidate_counts(
    candidates: DataFrame, deferred_links: DataFrame, links: DataFrame
) -> DataFrame:
    candidate_members = skew_join(
        candidates, deferred_links.select("item", "member", "weight"), "item", "left"
    )
    weight_lookup = links.selectExpr(
        "member", "item AS other", "weight AS other_weight"
    )
    return (
        skew_join(candidate_members, weight_lookup, ["member", "other"], "left")
        .groupBy("item", "other")
        .agg(
            F.expr("max(shared) + count(other_weight) AS shared"),
            F.expr("max(product) + zeroifnull(sum(weight * other_weight)) AS product"),
        )
    )


def _similarity_order() -> list[Column | str]:
    return [round_for_comparison("product").desc(), "other"]
