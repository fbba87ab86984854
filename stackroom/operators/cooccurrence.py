"""Exact co-occurrence counts: how many members two items share, such as the readers of two books.

Generating a member's item pairs is quadratic in its item count, so two optimizations are applied
to large members. Neither affects the counts.

Prefix filtering (Bayardo, Ma and Srikant, 2007): a pair that shares `t` members still shares one
after each item's `t - 1` largest members (its suffix) are excluded. The largest members therefore
generate no candidate pairs; they are only looked up for the candidates that other members generate.

Tiling: the items of any other large member are hashed into chunks, and each pair of chunks is a
separate, bounded unit of work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute
from stackroom.operators.joins import skew_join
from stackroom.operators.ranking import top_n_per_group
from stackroom.scratch import materialize

CHUNK_SIZE = 256

_PAIR_COLUMNS = ["item_a", "item_b"]


def count_cooccurrences(
    links: DataFrame,
    member_col: str,
    item_col: str,
    min_shared: int,
    weight: Column | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the pairs `item_a < item_b` with at least `min_shared` members in common.

    `shared` counts those members, and `product` sums the products of their two weights. `links`
    must contain distinct, non-null (member, item) pairs, and is scanned several times.
    """
    weight = F.lit(1) if weight is None else weight
    links = links.select(
        F.col(member_col).alias("member"),
        F.col(item_col).alias("item"),
        weight.alias("weight"),
    )
    frequent_items = (
        links.groupBy("item")
        .count()
        .filter(F.col("count") >= min_shared)
        .select("item")
    )
    large_members = (
        links.groupBy("member")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > chunk_size)
    )
    links = skew_join(links, frequent_items, "item", "semi")
    if large_members.isEmpty():
        pairs = _count_in_tiles(links.withColumn("chunks", F.lit(1)))
    else:
        pairs = _count_with_large_members(links, large_members, min_shared, chunk_size)
    return pairs.filter(F.col("shared") >= min_shared)


def _count_with_large_members(
    links: DataFrame, large_members: DataFrame, min_shared: int, chunk_size: int
) -> DataFrame:
    with_sizes = materialize(skew_join(links, large_members, "member", "left"))
    large_links = with_sizes.filter("size IS NOT NULL")
    suffix_links = top_n_per_group(
        large_links, "item", [F.desc("size"), "member"], min_shared - 1
    ).select("item", "member")
    n_chunks = F.ceil(F.coalesce("size", F.lit(1)) / chunk_size).cast("int")
    prefix_links = with_sizes.join(suffix_links, ["item", "member"], "anti").withColumn(
        "chunks", n_chunks
    )
    candidate_pairs = materialize(_count_in_tiles(prefix_links))

    suffix_members = suffix_links.groupBy("item").agg(F.collect_list("member"))
    probes = candidate_pairs.select(*_PAIR_COLUMNS)
    for side in _PAIR_COLUMNS:
        probes = skew_join(
            probes, suffix_members.toDF(side, f"aside_{side}"), side, "left"
        )
    suffix_union = (
        "array_union(coalesce(aside_item_a, array()), coalesce(aside_item_b, array()))"
    )
    matches = probes.selectExpr(*_PAIR_COLUMNS, f"explode({suffix_union}) AS member")
    for side in _PAIR_COLUMNS:
        weights = large_links.selectExpr(
            "member", f"item AS {side}", f"weight AS weight_{side}"
        )
        matches = skew_join(matches, weights, ["member", side])
    suffix_counts = matches.selectExpr(
        *_PAIR_COLUMNS, "1 AS shared", "weight_item_a * weight_item_b AS product"
    )
    grouped = candidate_pairs.unionByName(suffix_counts).groupBy(*_PAIR_COLUMNS)
    return grouped.agg(
        F.sum("shared").alias("shared"), F.sum("product").alias("product")
    )


def _count_in_tiles(links: DataFrame) -> DataFrame:
    """Count item pairs tile by tile. A tile pairs two of a member's chunks, or one chunk with itself."""
    chunked = links.selectExpr(
        "member",
        "struct(item, weight) AS entry",
        "pmod(hash(item), chunks) AS chunk",
        "explode(sequence(0, chunks - 1)) AS other",
    )
    tile_keys = ["member", "low", "high"]
    tile_entries = chunked.selectExpr(
        "*", "least(chunk, other) AS low", "greatest(chunk, other) AS high"
    )
    tiles = (
        repartition_for_compute(tile_entries, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("collect_list(entry) FILTER (WHERE chunk = low) AS lows"),
            F.expr("collect_list(entry) FILTER (WHERE chunk = high) AS highs"),
        )
    )
    pairs = (
        tiles.selectExpr("low < high AS is_mixed", "highs", "explode(lows) AS one")
        .selectExpr("is_mixed", "one", "explode(highs) AS two")
        .filter("is_mixed OR one.item < two.item")
    )
    return pairs.groupBy(
        F.expr("least(one.item, two.item) AS item_a"),
        F.expr("greatest(one.item, two.item) AS item_b"),
    ).agg(
        F.count("*").alias("shared"), F.expr("sum(one.weight * two.weight) AS product")
    )
