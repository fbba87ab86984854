"""Split a corpus into shards stratified by source, using only built-in functions.

Rows are ranked within their source by a seeded hash. The `r`-th of `n` rows gets the fractional rank
`(r - 1/2) / n`, which spreads every source evenly between 0 and 1. Any contiguous range of rows in that order,
including every shard and every part of one, then preserves the source proportions.

Both rankings run over evenly sized slices of the rows, so a dominant source never ends up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.llm.corpus import deduplicate_by_id
from stackroom.operators.joins import skew_join
from stackroom.operators.sequences import position, scan_groups
from stackroom.scratch import materialize, self_contained


@self_contained
def assign_shards(
    documents: DataFrame, shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each `doc_id` a `shard` and a `slot` within it, both zero-based. Shard sizes differ by at most one row.

    The result depends on the ids, their strata in `by` and the seed, not on row order or partitioning. Null is its
    own stratum. Text is not read, so identical texts may land in different shards. Rows with a null id are dropped,
    and duplicate ids keep the maximum stratum value. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    df = deduplicate_by_id(documents.select("doc_id", by), by=by).select(
        "doc_id",
        F.to_json(F.struct(by)).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
    )
    ranked = scan_groups(df, ["stratum"], ["lot", "doc_id"], rank=position())
    with_counts = skew_join(ranked, df.groupBy("stratum").count(), "stratum")
    fractional_ranks = materialize(
        with_counts.selectExpr("doc_id", "lot", "(rank - 0.5D) / count AS fraction")
    )
    n_rows = fractional_ranks.count()
    ordered = scan_groups(
        fractional_ranks, [], ["fraction", "lot", "doc_id"], place=position()
    )
    sharded = ordered.selectExpr(
        "doc_id", "place", f"(place - 1) * {shards} DIV {max(n_rows, 1)} AS shard"
    )
    slot_expr = f"place - 1 - (shard * {n_rows} + {shards - 1}) DIV {shards}"
    return sharded.selectExpr(
        "doc_id", "CAST(shard AS int) AS shard", f"{slot_expr} AS slot"
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, by: str = "source", seed: int = 0
) -> None:
    """Write the documents as Parquet to new `shard=<number>` partitions, whose files hold ascending ranges of `slot`.

    Existing `shard` and `slot` columns are replaced.
    """
    documents = deduplicate_by_id(documents, by=by)
    sharded = documents.drop("shard", "slot").join(
        assign_shards(documents, shards, by, seed), "doc_id"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
