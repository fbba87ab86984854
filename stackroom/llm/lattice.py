"""Find near-duplicate embeddings with multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

In each hash table, a unit vector is randomly projected and quantized to E8 lattice points, which identify its home
cell. It also probes the nearest neighbouring cells. Two vectors form a candidate pair if one probes the other's
home cell, and are linked if their exact cosine similarity is at least the threshold.

Each pair is counted only at its first collision, so link counts can be summed without materializing the pairs.
Large cells are split into tiles of bounded size, each evaluated with one matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackroom.llm.batches import Batches, flatten_lists, map_groups
from stackroom.llm.corpus import deduplicate_by_id
from stackroom.llm.e8 import nearest_points, neighbour_steps
from stackroom.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    group_exact_duplicates,
    assign_components,
    select_representatives,
)
from stackroom.operators.joins import skew_join
from stackroom.scratch import materialize, self_contained

TILE_SIDE = 256

_CELL_KEYS = ["dimensions", "table", "cell"]
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH. Each table projects to `blocks` copies of E8, scaled by `width`, and probes `neighbours` extra cells.

    The defaults give over 99% recall at a cosine similarity of 0.98. Increasing `tables`, `neighbours` or `width`
    improves recall, and each additional block makes random collisions several hundred times less likely.
    """

    tables: int = 10
    blocks: int = 3
    neighbours: int = 7
    width: float = 1.5
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys for each unit vector and table: the home cell first, then the probed neighbours."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.blocks, 8)
        directions = rng.standard_normal((unit_vectors.shape[1], *shape)) / self.width
        projected = np.tensordot(unit_vectors, directions, 1) + rng.uniform(0, 2, shape)
        lattice_points = nearest_points(projected)

        # Keys are linear in the doubled coordinates, so each neighbour's key differs by a constant offset.
        multipliers = rng.integers(-(2**63), 2**63, shape)
        keys = ((2 * lattice_points).astype(np.int64) * multipliers).sum(axis=(2, 3))[
            ..., None
        ]
        key_offsets = (
            multipliers @ (2 * neighbour_steps()).astype(np.int64).T
        ).reshape(1, self.tables, -1)
        costs = (
            (lattice_points - projected).reshape(-1, 8) @ neighbour_steps().T
        ).reshape(len(unit_vectors), self.tables, -1)
        nearest = np.argpartition(costs, self.neighbours, axis=2)[
            ..., : self.neighbours
        ]
        return np.concatenate(
            [keys, keys + np.take_along_axis(key_offsets, nearest, axis=2)], axis=2
        )


@self_contained
def cosine_classes(
    embeddings: DataFrame,
    threshold: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster embeddings with the same `label` by cosine similarity.

    Returns each `vec_id` with its `n_links` and `component_id`, the smallest id in its connected component.

    A row has no links if its label is null, or its `embedding` is null, empty, all zeros or contains a null or
    non-finite value. Embeddings of different dimensions are never linked, and identical ones always are. Rows with
    a null id are dropped, and duplicate ids keep the maximum embedding. `tile_side` does not affect the result.
    """
    vectors = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    vectors = vectors.selectExpr(
        "CAST(vec_id AS long) AS node",
        "CAST(embedding AS array<double>) AS vector",
        "label",
    )
    is_valid = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    digest = f"IF({is_valid}, unhex(sha2(to_json(struct(label, vector)), 256)), NULL) AS digest"
    members = materialize(
        group_exact_duplicates(materialize(vectors.selectExpr("node", digest)))
    )

    deduplicated = (
        vectors.filter(is_valid)
        .join(select_representatives(members), "node")
        .withColumn("label", F.xxhash64("label"))
    )
    schema = "node long, copies long, unit array<double>, cells array<long>"
    hashed_vectors = materialize(
        deduplicated.mapInArrow(partial(_locate, hashing), schema)
    )
    tiles = _assign_tiles(hashed_vectors, hashing, tile_side).join(
        hashed_vectors, "node"
    )
    link_stats = map_groups(
        tiles,
        [*_CELL_KEYS, "tile"],
        partial(_link_tile, threshold, hashing.tables),
        LINK_STATS_SCHEMA,
    )
    return assign_components(members, link_stats).selectExpr(
        "node AS vec_id", "n_links", "component_id"
    )


def _locate(hashing: LatticeHash, batches: Batches) -> Batches:
    """L2-normalize each vector and compute its cell keys, offset by the label's hash to keep labels separate."""
    for batch in batches:
        dims = np.diff(batch["vector"].offsets)
        for dim in np.unique(dims):
            same_dim_rows = batch.filter(dims == dim)
            for start in range(0, same_dim_rows.num_rows, _VECTOR_BATCH_SIZE):
                rows = same_dim_rows.slice(start, _VECTOR_BATCH_SIZE)
                vectors = _to_matrix(rows["vector"])
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                cells = (
                    hashing.cells(unit_vectors).reshape(len(unit_vectors), -1)
                    + rows["label"].to_numpy()[:, None]
                )
                columns = {
                    "node": rows["node"],
                    "copies": rows["copies"],
                    "unit": list(unit_vectors),
                    "cells": list(cells),
                }
                yield pa.record_batch(columns)


def _assign_tiles(
    hashed_vectors: DataFrame, hashing: LatticeHash, tile_side: int
) -> DataFrame:
    """Assign nodes to tiles within each cell that has a candidate pair.

    A cell's tiles form a grid. Nodes indexed in the cell (`resides`) are hash-partitioned across its rows. Query
    nodes (`asks`), which are all nodes that probe the cell including the indexed ones, are partitioned across its columns.
    """
    probes = hashed_vectors.selectExpr(
        "node", "size(unit) AS dimensions", "posexplode(cells) AS (number, cell)"
    )
    n_probes = hashing.neighbours + 1
    probes = probes.selectExpr(
        "*", f"number DIV {n_probes} AS table", f"number % {n_probes} = 0 AS at_home"
    ).drop("number")
    cell_counts = probes.groupBy(*_CELL_KEYS).agg(
        F.count_if("at_home").alias("residents"), F.count("*").alias("askers")
    )
    grids = cell_counts.filter("residents > 0 AND askers > 1").selectExpr(
        *_CELL_KEYS,
        f"ceil(residents / {tile_side}) AS height",
        f"ceil(askers / {tile_side}) AS width",
    )
    bucketed = skew_join(probes, grids, _CELL_KEYS).selectExpr(
        "*",
        "IF(at_home, pmod(xxhash64(node), height), NULL) AS line",
        "pmod(xxhash64(node), width) AS lane",
    )
    query_tiles = "sequence(lane, (height - 1) * width + lane, width)"
    indexed_tiles = (
        "IF(at_home, sequence(line * width, line * width + width - 1), array())"
    )
    tiled = bucketed.selectExpr(
        "*", f"explode(array_union({query_tiles}, {indexed_tiles})) AS tile"
    )
    return tiled.selectExpr(
        "node",
        *_CELL_KEYS,
        "tile",
        "tile % width = lane AS asks",
        "tile DIV width <=> line AS resides",
    )


def _link_tile(threshold: float, tables: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    unit_vectors = _to_matrix(tile["unit"])
    cells = _to_matrix(tile["cells"]).reshape(len(nodes), tables, -1)
    queries, indexed = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("asks", "resides")
    )
    matches = np.nonzero(
        (unit_vectors[queries] @ unit_vectors[indexed].T >= threshold)
        & (queries[:, None] != indexed)
    )
    queries = queries[matches[0]]
    indexed = indexed[matches[1]]

    current_table = tile["table"][0].as_py()
    for table in range(current_table + 1):
        if not len(queries):
            break
        forward_hit = (cells[queries, table] == cells[indexed, table, :1]).any(axis=1)
        reverse_hit = (cells[indexed, table] == cells[queries, table, :1]).any(axis=1)
        # If a pair's first collision occurs in both directions, count only the one where the query has the smaller id.
        is_duplicate = (
            forward_hit | reverse_hit
            if table < current_table
            else reverse_hit & (nodes[indexed] < nodes[queries])
        )
        queries = queries[~is_duplicate]
        indexed = indexed[~is_duplicate]
    link_stats = LinkStats(nodes, tile["copies"].to_numpy())
    link_stats.add(queries, indexed)
    return link_stats.rows()


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), -1)
