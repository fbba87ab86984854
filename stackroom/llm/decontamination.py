"""Find benchmark items inside documents by SimHash, using built-in functions only.

1. A window as long as an item slides over the text. Its 64-bit SimHash is a running sum: a shingle adds its
   weighted votes when it enters the window and takes them back when it leaves.
2. Fingerprints are cut into four blocks. Two that are within `radius` bits differ by at most `radius // 4` bits
   in some block, so indexing each item under all such variants of its blocks finds every one (Norouzi et al., 2012).
3. The exact weighted Jaccard similarity of the window's and the item's shingles decides. A shingle weighs as
   much as it has characters, so phrases of short, common words count for little.

Fingerprints are not computed for windows that step 3 is bound to refuse, because too little of their weight occurs
in any item of their size. That spares nearly all of a clean text and changes no result.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackroom.frames import repartition_for_compute
from stackroom.llm.corpus import (
    BROADCAST_BYTES,
    evaluate_once,
    filter_by_ids,
    join_lookup,
    deduplicate_by_id,
    select_document_texts,
)
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained

_SIMHASH_BITS = 64
_NUM_BLOCKS = 4
_BLOCK_BITS = _SIMHASH_BITS // _NUM_BLOCKS
_LOOKUP_ROW_BYTES = 64
_SPAN_KEYS = ["doc_id", "size", "offset"]


@dataclass(frozen=True)
class MatchConfig:
    """A window matches an item if it is within `radius` bits of it and at least `threshold` similar."""

    shingle_words: int = 3
    radius: int = 15
    threshold: float = 0.7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius <= _SIMHASH_BITS
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "need a shingle of a word or more, a radius of 0 to 64 and a threshold in (0, 1]"
            )


@self_contained
def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """The best match of each `doc_id` and `item_id`: its `similarity`, `distance` in bits and first word, `start`.

    Words are runs of letters, marks and digits in lower case. A document shorter than an item is one window. Null
    texts and texts shorter than a shingle match nothing, on either side. Documents without an id are ignored, and
    of those that share an id the greatest text counts. Every benchmark row counts, whatever its id.
    """
    k = matching.shingle_words
    texts = select_document_texts(documents)
    items = materialize(_prepare_benchmark_items(benchmark, k))
    vocabulary = materialize(_build_shingle_vocabulary(items))
    hits = join_lookup(
        _shingle_positions(texts, k),
        vocabulary,
        "key",
        _estimate_lookup_bytes(vocabulary),
        broadcast_bytes,
    )
    stretches = materialize(
        _extract_spans(
            texts, materialize(_find_candidate_ranges(hits, matching.threshold)), k
        )
    )

    flips = matching.radius // _NUM_BLOCKS
    index_bytes = (
        _estimate_lookup_bytes(items)
        * _NUM_BLOCKS
        * sum(comb(_BLOCK_BITS, count) for count in range(flips + 1))
    )
    probes = _explode_blocks(_window_fingerprints(stretches))
    met = join_lookup(
        probes, _build_block_index(items, flips), "slot", index_bytes, broadcast_bytes
    )
    near = met.selectExpr(
        *_SPAN_KEYS,
        "start",
        "item",
        "bit_count(fingerprint ^ item_fingerprint) AS distance",
    )
    candidates = near.filter(F.col("distance") <= matching.radius).distinct()

    scored = _with_similarity(candidates, stretches, items).filter(
        F.col("similarity") >= matching.threshold
    )
    best_first = Window.partitionBy("doc_id", "item_id").orderBy(
        F.desc("similarity"), "distance", "start"
    )
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .filter("rank = 1")
        .drop("rank")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Per `doc_id`: whether it is `contaminated`, by how many items (`n_items`), and the best `similarity` or 0."""
    leaks = find_leaks(documents, benchmark, matching)
    found = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    return ids.join(found, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents in which `find_leaks` finds nothing, one row per id, with all their columns."""
    documents = deduplicate_by_id(documents)
    return filter_by_ids(
        documents, find_leaks(documents, benchmark, matching).select("doc_id"), "anti"
    )


def _prepare_benchmark_items(benchmark: DataFrame, k: int) -> DataFrame:
    """Each different `item` with its `item_ids`, its `shingles`, their number as `size`, and its fingerprint."""
    worded = benchmark.select(
        "item_id", _words(F.col("text").cast("string")).alias("words")
    )
    items = (
        worded.filter(F.size("words") >= k)
        .groupBy("words")
        .agg(F.collect_set(F.struct("item_id")).alias("ids"))
    )
    items = items.select(
        F.unhex(F.md5(F.array_join("words", " "))).alias("item"),
        F.col("ids.item_id").alias("item_ids"),
        _shingles(F.col("words"), k).alias("shingles"),
    )
    votes = items.select("item", F.explode("shingles").alias("shingle"))
    votes = votes.selectExpr(
        "item", "xxhash64(shingle) AS bits", "length(shingle) AS weight"
    )
    fingerprints = votes.groupBy("item").agg(_simhash().alias("fingerprint"))
    return items.withColumn("size", F.size("shingles")).join(fingerprints, "item")


def _build_shingle_vocabulary(items: DataFrame) -> DataFrame:
    """Per shingle `key` and item `size`: the shingle's `weight`, and that of the `lightest` such item with it."""
    shingles = items.select(
        "size", _shingle_weight(F.array_distinct("shingles")).alias("total"), "shingles"
    )
    shingles = shingles.select("size", "total", F.explode("shingles").alias("shingle"))
    keyed = shingles.groupBy(F.xxhash64(F.split("shingle", " ")).alias("key"), "size")
    return keyed.agg(
        F.max(F.length("shingle")).alias("weight"), F.min("total").alias("lightest")
    )


def _shingle_positions(texts: DataFrame, k: int) -> DataFrame:
    """The `key` of the shingle `at` each position of each text."""
    worded = texts.select("doc_id", _words(F.col("text")).alias("words"))
    places = worded.selectExpr(
        "doc_id", "words", f"explode(sequence(0, greatest(size(words) - {k}, 0))) AS at"
    )
    return places.select(
        "doc_id",
        "at",
        F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(k))).alias("key"),
    )


def _find_candidate_ranges(hits: DataFrame, threshold: float) -> DataFrame:
    """Per document, the `ranges` of window starts, from `offset` to `last`, that may reach the threshold.

    A window's shared weight is at most that of the hits from its first shared shingle to one window length on.
    """
    same_size = Window.partitionBy("doc_id", "size")
    # Counted in window lengths, one frame serves all sizes.
    ahead = F.sum("weight").over(
        same_size.orderBy(F.col("at") / F.col("size")).rangeBetween(0, 1)
    )
    dense = hits.withColumn("ahead", ahead).filter(
        F.col("ahead") / F.col("lightest") >= threshold
    )
    in_order = same_size.orderBy("at")
    opens = F.col("at") - F.lag("at").over(in_order) > F.col("size")
    numbered = dense.withColumn("opens", opens).withColumn(
        "range", F.count_if("opens").over(in_order)
    )
    ranges = numbered.groupBy("doc_id", "size", "range").agg(
        F.expr("greatest(min(at) - size + 1, 0) AS offset"), F.max("at").alias("last")
    )
    return ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("size", "offset", "last")).alias("ranges")
    )


def _extract_spans(texts: DataFrame, ranges: DataFrame, k: int) -> DataFrame:
    """The `shingles` that the windows of each range cover."""

    def stretch(words: Column, part: Column) -> Column:
        covered = F.slice(
            words,
            part["offset"] + 1,
            part["last"] - part["offset"] + part["size"] + k - 1,
        )
        return part.dropFields("last").withField("shingles", _shingles(covered, k))

    each = evaluate_once(
        _words(F.col("text")),
        lambda words: F.transform("ranges", lambda part: stretch(words, part)),
    )
    return (
        filter_by_ids(texts, ranges.select("doc_id"))
        .join(ranges, "doc_id")
        .select("doc_id", F.inline(each))
    )


def _window_fingerprints(stretches: DataFrame) -> DataFrame:
    """The `fingerprint` of the window at each `start` within each stretch."""
    shingles = repartition_for_compute(stretches, *_SPAN_KEYS).selectExpr(
        *_SPAN_KEYS, "size(shingles) AS length", "posexplode(shingles) AS (at, shingle)"
    )
    enters = "greatest(at - size + 1, 0) AS start, length(shingle) AS weight, at + 1 >= least(size, length) AS fills"
    leaves = "at + 1 AS start, -length(shingle) AS weight, false AS fills"
    votes = shingles.selectExpr(
        *_SPAN_KEYS,
        "xxhash64(shingle) AS bits",
        f"inline(array(struct({enters}), struct({leaves})))",
    )
    running = _simhash(f"OVER (PARTITION BY {', '.join(_SPAN_KEYS)} ORDER BY start)")
    return (
        votes.select(*_SPAN_KEYS, "start", "fills", running.alias("fingerprint"))
        .filter("fills")
        .drop("fills")
    )


def _explode_blocks(fingerprints: DataFrame) -> DataFrame:
    """One row per block. Its `slot` holds the window's size, the block's number and, lowest, the block's bits."""
    value = f"shiftright(fingerprint, block * {_BLOCK_BITS}) & {2**_BLOCK_BITS - 1}"
    slot = f"shiftleft(CAST(size AS long) * {_NUM_BLOCKS} + block, {_BLOCK_BITS}) | ({value})"
    blocks = fingerprints.selectExpr(
        "*", f"explode(sequence(0, {_NUM_BLOCKS - 1})) AS block"
    )
    return blocks.selectExpr(*fingerprints.columns, f"{slot} AS slot")


def _build_block_index(items: DataFrame, flips: int) -> DataFrame:
    """Each `item` under every `slot` that is at most `flips` bits from one of its blocks."""
    masks = ", ".join(
        str(mask) for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= flips
    )
    blocks = _explode_blocks(items.select("item", "size", "fingerprint")).selectExpr(
        "*", f"explode(array({masks})) AS mask"
    )
    return blocks.selectExpr(
        "slot ^ mask AS slot", "item", "fingerprint AS item_fingerprint"
    )


def _with_similarity(
    candidates: DataFrame, stretches: DataFrame, items: DataFrame
) -> DataFrame:
    windows = candidates.join(stretches, _SPAN_KEYS).selectExpr(
        "doc_id",
        "item",
        "distance",
        "offset + start AS start",
        "slice(shingles, start + 1, size) AS seen",
    )
    pairs = skew_join(windows, items.select("item", "item_ids", "shingles"), "item")
    similarity = _shingle_weight(
        F.array_intersect("seen", "shingles")
    ) / _shingle_weight(F.array_union("seen", "shingles"))
    item_id = F.explode("item_ids").alias("item_id")
    return pairs.select(
        "doc_id", item_id, similarity.alias("similarity"), "distance", "start"
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column, k: int) -> Column:
    """The runs of `k` words in an array of at least that many."""

    def runs(bound: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(bound) - k + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(bound, start, k), " ")
        )

    return evaluate_once(words, runs)


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _simhash(over: str = "") -> Column:
    """The bits for which the rows' `bits` have a majority by `weight`, in a group or `over` a window."""
    votes = (
        f"sum(weight * (2 * getbit(bits, {bit}) - 1)) {over}"
        for bit in range(_SIMHASH_BITS)
    )
    digits = ", ".join(f"IF({vote} > 0, '1', '0')" for vote in votes)
    return F.expr(f"CAST(conv(reverse(concat({digits})), 2, -10) AS long)")


def _estimate_lookup_bytes(lookup: DataFrame) -> int:
    return lookup.count() * _LOOKUP_ROW_BYTES
