"""Synthetic point clouds, each covering a different edge case for the detectors."""

import numpy as np

N_POINTS = 2400

_random = np.random.default_rng(5)


def _one_in(n: int) -> np.ndarray:
    return _random.random((N_POINTS, 1)) < 1 / n


POINT_CLOUDS = {
    "far outliers": _random.normal(size=(N_POINTS, 3))
    * np.where(_one_in(200), 1000, 1),
    "heap": _random.normal(size=(N_POINTS, 2)) * np.where(_one_in(3), 0, 1),
    "lattice": _random.integers(0, 12, (N_POINTS, 3)).astype(float),
    "uneven units": np.column_stack(
        [_random.lognormal(21, 3, N_POINTS), _random.integers(1990, 2027, N_POINTS)]
    ),
    "nearly equal": 7 + 1e-6 * _random.normal(size=(N_POINTS, 1)),
    "wide clusters": np.repeat(_random.normal(size=(12, 32)), 200, axis=0)
    + _random.normal(size=(N_POINTS, 32)),
}
