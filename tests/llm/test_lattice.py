import numpy as np
import pytest

from stackroom.llm.e8 import nearest_points, neighbour_steps
from stackroom.llm.lattice import LatticeHash, cosine_classes
from tests.comparison import assert_same_rows
from tests.llm.corpora import classes, with_conflicting_columns
from tests.rows import create_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_points(points)
    assert len(neighbour_steps()) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ neighbour_steps().T <= 1 + 1e-9).all()


def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs():
    rng = np.random.default_rng(0)
    vectors, unrelated = unit(rng.standard_normal((2, 3000, 64)))
    orthogonal = unit(
        unrelated - (vectors * unrelated).sum(axis=1, keepdims=True) * vectors
    )

    def compute_collision_rate(paired_vectors):
        left = LatticeHash().cells(vectors)
        right = LatticeHash().cells(paired_vectors)
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.98 * vectors + (1 - 0.98**2) ** 0.5 * orthogonal)
        > 0.98
    )
    assert compute_collision_rate(unrelated) < 0.001


@pytest.mark.parametrize("tile_side", [256, 16])
def test_edges_match_brute_force_without_double_counting(spark, tile_side):
    rng = np.random.default_rng(1)
    centres = unit(rng.standard_normal((60, 32)))[
        [0] * 120 + list(rng.integers(0, 60, 240))
    ]
    vectors = centres + rng.standard_normal(centres.shape) * rng.uniform(
        0, 0.04, (len(centres), 1)
    )
    vectors = np.concatenate([vectors, vectors[100:140], 3 * vectors[:5]])
    labels = rng.integers(0, 2, len(vectors))
    true_pairs = np.triu(
        (unit(vectors) @ unit(vectors).T >= 0.98) & (labels == labels[:, None]), 1
    )
    cells = LatticeHash().cells(unit(vectors))
    probe_hits = (cells[:, None] == cells[None, :, :, :1]).any(axis=(2, 3))
    recalled_pairs = true_pairs & (probe_hits | probe_hits.T)
    assert recalled_pairs.sum() >= 0.99 * true_pairs.sum() > 1000

    df = with_conflicting_columns(
        create_df(
            spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
        )
    )
    clusters_df = cosine_classes(df, tile_side=tile_side).select(
        "vec_id", "component_id", "n_links"
    )
    assert_same_rows(
        clusters_df,
        [
            (i, *node_info)
            for i, node_info in enumerate(
                classes(len(vectors), np.argwhere(recalled_pairs).tolist())
            )
        ],
    )


def test_invalid_or_incompatible_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    similar_rows = [
        (30, [1e-300, 2e-300], 1),
        (31, [1e300, 2e300], 1),
        (31, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ]
    df = create_df(spark, SCHEMA, rows + similar_rows)
    assert_same_rows(
        cosine_classes(df),
        [*((row[0], 0, row[0]) for row in rows), (30, 1, 30), (31, 1, 30)],
    )
    assert cosine_classes(df.limit(0)).isEmpty()
