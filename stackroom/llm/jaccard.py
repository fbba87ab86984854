"""An exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

A set of `n` shingles can only match sets that appear in at least `T = ceil(threshold * n)` of its posting lists.

1. Deduplicate identical sets, and prune sets that overlap too little with all other sets combined.
2. Partition the rest into shards of bounded size, ordered to co-locate likely matches.
3. Route each set only to the shards in its `n - T + 1` shortest posting lists, so common phrases cause no fan-out.
4. Build an inverted index per shard and query it with DivideSkip for both local and remote sets.

No step produces false negatives. A large cluster of near-duplicates is spread over many tasks and its links are
only counted, but the run time is still proportional to the number of links.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackroom.llm.batches import flatten_lists, map_groups, map_slices, find_run_starts
from stackroom.llm.corpus import filter_by_ids, deduplicate_by_id, select_document_texts
from stackroom.llm.divide_skip import InvertedIndex
from stackroom.llm.fingerprints import sliding_reduce, word_fingerprints
from stackroom.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    group_exact_duplicates,
    assign_components,
)
from stackroom.operators.joins import skew_join
from stackroom.operators.sequences import running_total, scan_groups
from stackroom.scratch import materialize, self_contained

SHARD_SHINGLES = 400_000

# A set's prefix length is the number of shingles a match may lack, plus one, plus one per `_PREFIX_STEP` shingles.
_PREFIX_STEP = 20


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts are linked if their `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and up to 100 percent"
            )

    def required(self, size: int) -> int:
        """Return the minimum overlap a set of this size must have with any match."""
        return -(-size * self.percent // 100)


@self_contained
def jaccard_classes(
    documents: DataFrame,
    likeness: JaccardConfig = JaccardConfig(),
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (its connected component's minimum id) and `n_links`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one shingle. Null
    or blank texts have no shingles and no links. Rows with a null id are dropped, and duplicate ids resolve to the
    maximum text. `shard_shingles` bounds memory per task and does not affect the result.
    """
    texts = select_document_texts(documents).withColumnRenamed("doc_id", "node")
    members = _prefilter_candidates(texts, likeness)
    candidate_ids = members.filter("hopeful").select("node")
    sets = materialize(
        _shingle_sets(filter_by_ids(texts, candidate_ids), likeness, whole=True).drop(
            "digest"
        )
    )
    probes = materialize(_select_probe_shingles(sets))
    home_shards = materialize(_assign_home_shards(probes, members, shard_shingles))
    assigned_sets = filter_by_ids(
        sets.select("node", "shingles"), home_shards.select("node")
    )
    tasks = _build_shard_tasks(probes, home_shards, shard_shingles).join(
        assigned_sets, "node"
    )
    link_stats = map_groups(
        tasks, ["shard", "part"], partial(_search_shard, likeness), LINK_STATS_SCHEMA
    )
    components = assign_components(members, link_stats)
    return components.selectExpr(
        "node AS doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each `jaccard_classes` component, preserving all columns."""
    documents = deduplicate_by_id(documents)
    duplicates = jaccard_classes(documents, likeness).filter("doc_id != component_id")
    return filter_by_ids(documents, duplicates.select("doc_id"), "anti")


@self_contained
def _prefilter_candidates(texts: DataFrame, likeness: JaccardConfig) -> DataFrame:
    """Group documents by identical shingle sets, and flag representatives that may have a match as `hopeful`.

    The smallest fingerprints that two linked sets share appear in both prefixes. Prefix filtering therefore rules
    out most sets while reading only a fraction of the shingles.
    """
    prefixes = materialize(_shingle_sets(texts, likeness, whole=False))
    members = materialize(
        group_exact_duplicates(prefixes.select("node", "n_shingles", "digest"))
    )
    postings = _shared_postings(
        filter_by_ids(
            prefixes, members.filter("node != representative").select("node"), "anti"
        )
    )
    shared_counts = postings.groupBy("node", "required").count()
    candidate_flags = shared_counts.selectExpr(
        "node", f"count * {_PREFIX_STEP} >= required AS hopeful"
    )
    return members.join(candidate_flags, "node", "left")


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return the (`node`, `shingle`) postings of shingles found in multiple sets, with the posting list `length`."""
    postings = sets.select("node", "required", F.explode("shingles").alias("shingle"))
    lengths = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    return skew_join(postings, lengths, "shingle")


def _select_probe_shingles(sets: DataFrame) -> DataFrame:
    """Select each set's shared shingles except the `T - 1` most frequent. Linked sets keep their rarest shared one."""
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("length"), "shingle")
    )
    return (
        _shared_postings(sets)
        .withColumn("rank", rank)
        .filter("rank >= required")
        .select("node", "shingle")
    )


def _assign_home_shards(
    probes: DataFrame, members: DataFrame, shard_shingles: int
) -> DataFrame:
    """Assign each set that shares a probe a global position (`place`), which determines its `home` shard.

    Sets are ordered by their most frequent probe, which near-duplicates tend to have in common.
    """
    shared_probes = skew_join(
        probes, probes.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    anchors = shared_probes.groupBy("node").agg(
        F.max(F.struct("count", "shingle"))["shingle"].alias("anchor")
    )
    anchors_with_sizes = anchors.join(
        members.select("node", "n_shingles", "copies"), "node"
    )
    positions = scan_groups(
        anchors_with_sizes,
        [],
        ["anchor", "node"],
        place=running_total(F.col("n_shingles")),
    )
    return positions.selectExpr(
        "node", "n_shingles", "copies", "place", f"place DIV {shard_shingles} AS home"
    )


def _build_shard_tasks(
    probes: DataFrame, home_shards: DataFrame, shard_shingles: int
) -> DataFrame:
    """Route each set to its home `shard` and to any earlier shards that share a probe with it.

    A shard with many remote queries is replicated, and each `part` handles a subset of them.
    """
    sharded_probes = probes.join(home_shards.select("node", "home"), "node")
    shard_lookup = sharded_probes.select(
        "shingle", F.col("home").alias("shard")
    ).distinct()
    routes = (
        skew_join(sharded_probes, shard_lookup, "shingle")
        .filter("shard < home")
        .select("node", "shard")
        .distinct()
    )
    remote_queries = materialize(routes.join(home_shards, "node"))
    part_counts = remote_queries.groupBy("shard").agg(
        F.ceil(F.sum("n_shingles") / shard_shingles).alias("parts")
    )
    remote_sets = skew_join(remote_queries, part_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    local_sets = skew_join(
        home_shards.withColumn("shard", F.col("home")), part_counts, "shard", "left"
    )
    local_sets = local_sets.withColumn(
        "part", F.expr("explode(sequence(0, coalesce(parts, 1) - 1))")
    )
    return local_sets.unionByName(remote_sets).drop("parts", "n_shingles")


def _search_shard(likeness: JaccardConfig, task: pa.RecordBatch) -> pa.RecordBatch:
    """Link each query set to the matching local sets that precede it. Local sets act as queries only in part 0."""
    task = task.sort_by("place")
    shingles, offsets = flatten_lists(task["shingles"])
    sizes = np.diff(offsets).astype(np.int64)
    n_local = int((task["home"].to_numpy() == task["shard"].to_numpy()).sum())
    index = InvertedIndex(
        shingles[: offsets[n_local]], np.repeat(np.arange(n_local), sizes[:n_local])
    )
    link_stats = LinkStats(task["node"].to_numpy(), task["copies"].to_numpy())
    for query_idx in range(n_local if task["part"][0].as_py() else 1, len(sizes)):
        query = shingles[offsets[query_idx] : offsets[query_idx + 1]]
        candidates, overlaps = index.search(
            query, likeness.required(len(query)), before=query_idx
        )
        matches = candidates[
            100 * overlaps
            >= likeness.percent * (len(query) + sizes[candidates] - overlaps)
        ]
        link_stats.add(np.full(len(matches), query_idx), matches)
    return link_stats.rows()


def _shingle_sets(texts: DataFrame, likeness: JaccardConfig, whole: bool) -> DataFrame:
    schema = (
        "node long, n_shingles long, required int, digest binary, shingles array<long>"
    )
    return map_slices(texts, partial(_shingle_slice, likeness, whole), schema)


def _shingle_slice(
    likeness: JaccardConfig, whole: bool, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's shingle fingerprints in ascending order: the full set if `whole`, otherwise its prefix."""
    k = likeness.shingle_words
    word_hashes, n_words = word_fingerprints(pc.ascii_lower(texts["text"]))
    shingle_hashes = sliding_reduce(word_hashes, k)
    sizes, digests, shingle_sets = [], [], []
    for stop, count in zip(np.cumsum(n_words).tolist(), n_words.tolist()):
        start = stop - count
        shingles = np.sort(
            shingle_hashes[start : stop - k + 1]
            if count >= k
            else sliding_reduce(word_hashes[start:stop], k)[:1]
        )
        shingles = shingles[find_run_starts(shingles)].view(np.int64)
        size = len(shingles)
        sizes.append(size)
        digests.append(hashlib.sha256(shingles).digest() if size else None)
        shingle_sets.append(
            shingles
            if whole
            else shingles[: size - likeness.required(size) + size // _PREFIX_STEP + 1]
        )
    columns = {
        "node": texts["node"],
        "n_shingles": pa.array(sizes, pa.int64()),
        "required": pa.array(map(likeness.required, sizes), pa.int32()),
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)
