"""The E8 lattice, the densest packing in eight dimensions (Conway and Sloane, 1982).

Its points have all-integer or all-half-integer coordinates with an even sum. Its Voronoi cells are much closer to
spherical than cubes, so nearby vectors share a cell more often at the same cell volume.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each of `points`, whose last axis must have length 8."""
    integer = _nearest_even_sum(points)
    half_integer = _nearest_even_sum(points - 0.5) + 0.5
    integer_error, half_error = (
        ((points - nearest) ** 2).sum(axis=-1, keepdims=True)
        for nearest in (integer, half_integer)
    )
    return np.where(integer_error <= half_error, integer, half_integer)


@cache
def neighbour_steps() -> np.ndarray:
    """Return the 240 shortest lattice vectors, the offsets from a cell to its face-adjacent neighbours."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round every coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & is_odd) * np.where(errors < 0, -1, 1)
