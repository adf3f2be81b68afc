"""The Gaussian kernel and the one-class SVM's dual problem on a bounded number of items. Runs inside tasks."""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

KERNEL_CACHE_BYTES = 128 << 20

# A Newton step follows every so many pair steps, if at most so many weights lie between their bounds.
NEWTON_INTERVAL = 15
NEWTON_ITEMS = 200


def gaussian_kernel(
    points: np.ndarray, centres: np.ndarray, gamma: float
) -> np.ndarray:
    """Return ``exp(-gamma * squared distance)`` for every point and centre."""
    origin = np.median(centres, axis=0)
    points = (points - origin) * gamma**0.5
    centres = (centres - origin) * gamma**0.5
    left = np.column_stack(
        [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
    )
    right = np.column_stack(
        [2 * centres, -np.ones(len(centres)), -np.einsum("ij,ij->i", centres, centres)]
    )
    exponent = left @ right.T
    return np.exp(np.clip(exponent, -700, 0, out=exponent), out=exponent)


def solve_exactly(
    points: np.ndarray, gamma: float, nu: float, accuracy: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights of ``points``, and their margins minus 1.

    Working with ``kernel - 1`` keeps the digits that matter when a wide kernel is close to 1 everywhere.
    """
    features = np.ascontiguousarray(points.T)

    @lru_cache(maxsize=max(NEWTON_ITEMS, KERNEL_CACHE_BYTES // (8 * len(points))))
    def kernel_row(item: int) -> np.ndarray:
        apart = features - features[:, item, None]
        return np.expm1(-gamma * np.einsum("ij,ij->j", apart, apart))

    outermost_first = np.argsort(
        -((points - points.mean(axis=0)) ** 2).sum(axis=1), kind="stable"
    )
    spread = -kernel_row(outermost_first[0]).min()
    return solve_dual(
        kernel_row,
        np.full(len(points), 1 / (nu * len(points))),
        outermost_first,
        accuracy * spread,
    )


def solve_dual(
    kernel_row: Callable[[int], np.ndarray],
    caps: np.ndarray,
    likely_first: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``w'Kw`` over weights between 0 and ``caps`` that sum to 1; return them and the margins ``Kw``.

    This is sequential minimal optimisation with second-order pair selection (Fan, Chen and Lin 2005). It
    ends when no weighted item's margin exceeds that of an item with room by more than ``tolerance``.
    """
    weights = np.zeros(len(caps))
    margins = np.zeros(len(caps))
    filled_before = np.cumsum(caps[likely_first]) - caps[likely_first]
    weights[likely_first] = np.clip(1 - filled_before, 0, caps[likely_first])
    diagonal = np.zeros(len(caps))
    for item in np.flatnonzero(weights):
        margins += weights[item] * kernel_row(item)
        diagonal[item] = kernel_row(item)[item]

    least_curvature = tolerance * 1e-6 + 1e-300
    for step in range(1, 10_000 + 200 * len(caps)):
        gains = np.where(weights < caps, margins, np.inf).argmin()
        support = weights.nonzero()[0]
        excess = np.maximum(margins[support] - margins[gains], 0)
        if excess.max() <= tolerance or weights[gains] >= caps[gains]:
            return weights, margins
        gaining_row = kernel_row(gains)
        diagonal[gains] = gaining_row[gains]
        curvature = np.maximum(
            diagonal[gains] + diagonal[support] - 2 * gaining_row[support],
            least_curvature,
        )
        best = (excess * excess / curvature).argmax()
        loses = support[best]
        room = caps[gains] - weights[gains]
        moved = min(excess[best] / curvature[best], weights[loses], room)
        weights[gains] = caps[gains] if moved == room else weights[gains] + moved
        weights[loses] -= moved
        margins += moved * (gaining_row - kernel_row(loses))
        if step % NEWTON_INTERVAL == 0:
            _optimise_free_weights(kernel_row, caps, weights, margins, tolerance)
    raise ArithmeticError("The one-class SVM did not converge.")


def _optimise_free_weights(
    kernel_row: Callable[[int], np.ndarray],
    caps: np.ndarray,
    weights: np.ndarray,
    margins: np.ndarray,
    ridge: float,
) -> None:
    """Take Newton steps, in place, on the weights between their bounds; pair steps alone crawl among similar items."""
    free = np.flatnonzero((weights > 0) & (weights < caps))
    if not 2 < len(free) <= NEWTON_ITEMS:
        return
    rows = np.array([kernel_row(item) for item in free])
    among = rows[:, free]
    levelled = weights[free]
    room = caps[free]
    moving = np.arange(len(free))
    while len(moving) > 1:
        system = np.ones((len(moving) + 1, len(moving) + 1))
        system[:-1, :-1], system[-1, -1] = (
            among[np.ix_(moving, moving)] + ridge * np.eye(len(moving)),
            0,
        )
        slope = (margins[free] + among @ (levelled - weights[free]))[moving]
        direction = np.linalg.solve(system, np.append(slope.mean() - slope, 0))[:-1]
        direction -= direction.mean()
        bound = np.where(direction > 0, room[moving], 0)
        reach = np.abs(bound - levelled[moving]) / (np.abs(direction) + 1e-300)
        blocking = reach.argmin()
        levelled[moving] = np.clip(
            levelled[moving] + min(1, reach[blocking]) * direction, 0, room[moving]
        )
        if reach[blocking] >= 1:
            break
        levelled[moving[blocking]] = bound[blocking]
        moving = np.delete(moving, blocking)
    margins += (levelled - weights[free]) @ rows
    weights[free] = levelled


def choose_landmarks(
    points: np.ndarray, gamma: float, most: int, accuracy: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pick points whose kernel functions span those of all ``points``, by pivoted Cholesky decomposition.

    At most ``most`` are picked; the caller measures on all rows whether those were enough.
    Returns their positions and the matrix that turns kernel values with them into orthonormal coordinates.
    """
    factor = np.zeros((most, len(points)))
    unexplained = np.ones(len(points))
    chosen = [int(((points - np.median(points, axis=0)) ** 2).sum(axis=1).argmin())]
    for rank in range(most):
        pivot = chosen[rank]
        similarity = np.exp(-gamma * ((points - points[pivot]) ** 2).sum(axis=1))
        factor[rank] = (similarity - factor[:rank, pivot] @ factor[:rank]) / np.sqrt(
            unexplained[pivot]
        )
        unexplained -= factor[rank] ** 2
        if rank == 0:
            enough = max(accuracy * unexplained.mean(), 1e-11)
        if unexplained.max() <= enough or rank == most - 1:
            break
        chosen.append(int(unexplained.argmax()))
    return np.array(chosen), np.linalg.inv(np.triu(factor[: len(chosen), chosen]))
