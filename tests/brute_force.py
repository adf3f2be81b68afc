"""Reference implementations of the three detectors, sharing no code with the library, plus assertion helpers."""

import math

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        (left_col[:, None] - right_col) ** 2
        for left_col, right_col in zip(left.T, right.T)
    )


def neighbours(
    train: np.ndarray, test: np.ndarray | None = None, k: int = 20
) -> tuple[np.ndarray, np.ndarray]:
    """Return k-NN indices and distances in ``train`` for ``test`` (default: each training row, excluding itself)."""
    queries = train if test is None else test
    indices = []
    distances = []
    for i, query in enumerate(queries):
        query_distances = np.round(np.sqrt(squared_distances(query[None], train)[0]), 6)
        if test is None:
            query_distances[i] = np.inf
        effective_k = min(k, len(train) - 1)
        candidates = np.flatnonzero(
            query_distances
            <= np.partition(query_distances, effective_k - 1)[effective_k - 1]
        )
        indices.append(
            candidates[
                np.argsort(query_distances[candidates], kind="stable")[:effective_k]
            ]
        )
        distances.append(query_distances[indices[-1]])
    return np.array(indices), np.array(distances)


def outlier_factors(
    train: np.ndarray, test: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Return novelty LOF scores for ``test`` (default: standard LOF for ``train``) and the training cutoff."""
    indices, distances = neighbours(train)
    k_distance = distances[:, -1]
    density = 1 / (1e-10 + np.maximum(distances, k_distance[indices]).mean(axis=1))
    factors = density[indices].mean(axis=1) / density
    cutoff = np.quantile(factors, 0.95)
    if test is not None:
        indices, distances = neighbours(train, test)
        factors = density[indices].mean(axis=1) * (
            1e-10 + np.maximum(distances, k_distance[indices]).mean(axis=1)
        )
    return factors, cutoff


def forest_scores(
    train: np.ndarray, test: np.ndarray, n_trees: int = 300
) -> np.ndarray:
    rng = np.random.default_rng(2008)
    sample_size = min(256, len(train))
    path_lengths = np.zeros(len(test))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def accumulate_path_lengths(
        sample: np.ndarray, test_indices: np.ndarray, depth: int
    ) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_lengths[test_indices] += depth + average_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        split = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        sample_left_mask = sample[:, feature] <= split
        test_left_mask = test[test_indices, feature] <= split
        accumulate_path_lengths(
            sample[sample_left_mask], test_indices[test_left_mask], depth + 1
        )
        accumulate_path_lengths(
            sample[~sample_left_mask], test_indices[~test_left_mask], depth + 1
        )

    for _ in range(n_trees):
        accumulate_path_lengths(
            train[rng.choice(len(train), sample_size, replace=False)],
            np.arange(len(test)),
            0,
        )
    return 2 ** -(path_lengths / n_trees / average_path_length(sample_size))


def kernel_gamma(train: np.ndarray) -> float:
    return 1.0 if train.var() < 1e-12 else 1 / (train.shape[1] * train.var())


def svm_scores(train: np.ndarray, test: np.ndarray) -> np.ndarray:
    """Solve the dual with a primal-dual interior-point method, and return how far each row is outside the boundary."""
    n, gamma = len(train), kernel_gamma(train)
    kernel = np.expm1(-gamma * squared_distances(train, train))
    alpha_sum = 0.05 * n
    hessian = kernel / (alpha_sum * max(-kernel.min(), 1e-300))
    alpha = np.full(n, 0.05)
    z_lower = np.ones(n)
    z_upper = np.ones(n)
    offset = 0.0
    kkt_matrix = np.ones((n + 1, n + 1))
    kkt_matrix[n, n] = 0
    while (gap := (alpha @ z_lower + (1 - alpha) @ z_upper) / (2 * n)) > 1e-12:
        mu = 0.1 * gap
        kkt_matrix[:n, :n] = hessian + np.diag(z_lower / alpha + z_upper / (1 - alpha))
        direction = np.linalg.solve(
            kkt_matrix,
            np.append(mu / alpha - mu / (1 - alpha) - hessian @ alpha - offset, 0),
        )
        d_alpha = direction[:n]
        dz_lo = (mu - z_lower * d_alpha) / alpha - z_lower
        dz_up = (mu + z_upper * d_alpha) / (1 - alpha) - z_upper
        step = (
            0.99
            / np.r_[
                -d_alpha / alpha,
                d_alpha / (1 - alpha),
                -dz_lo / z_lower,
                -dz_up / z_upper,
                0.99,
            ].max()
        )
        alpha = alpha + step * d_alpha
        offset = offset + step * direction[n]
        z_lower = z_lower + step * dz_lo
        z_upper = z_upper + step * dz_up
    rho = np.sort(kernel @ alpha)[n // 20]
    return (rho - np.expm1(-gamma * squared_distances(test, train)) @ alpha) / alpha_sum


def assert_forest(
    scores, labels, train: np.ndarray, test: np.ndarray | None = None, cutoff=None
) -> None:
    """Check the scores for ``test`` (default: ``train``) against a larger, independent isolation forest."""
    expected = forest_scores(train, train if test is None else np.r_[train, test])
    errors = np.abs(np.asarray(scores) - expected[-len(scores) :])
    assert errors.mean() <= 0.02 and errors.max() <= 0.1
    cutoff = np.quantile(scores, 0.95) if cutoff is None else cutoff
    assert np.all(np.abs(cutoff - np.quantile(expected[: len(train)], 0.95)) <= 0.04)
    assert np.array_equal(labels, scores > cutoff)


def assert_lof(
    scores, labels, train: np.ndarray, test: np.ndarray | None = None
) -> None:
    """Check the novelty LOF scores for ``test`` (default: standard LOF for ``train``) against the reference."""
    expected, cutoff = outlier_factors(train, test)
    np.testing.assert_allclose(scores, expected, rtol=1e-9)
    assert np.array_equal(labels, expected > 1.000000001 * cutoff)


def assert_svm(
    scores,
    labels,
    train: np.ndarray,
    test: np.ndarray | None = None,
    exact: bool = False,
) -> None:
    """Check the scores for ``test`` (default: ``train``) against the optimal one-class SVM solution."""
    expected = svm_scores(train, train if test is None else test)
    errors = np.abs(np.asarray(scores) - expected)
    flagged = np.asarray(labels) == 1
    assert np.array_equal(flagged, scores > 0)
    assert (
        errors.mean() <= 0.01
        and errors.max() <= 0.15
        and flagged[expected > 0.05].all()
    )
    if exact:
        kernel_range = -np.expm1(
            -kernel_gamma(train) * squared_distances(train, train).max()
        )
        assert errors.max() <= 0.001 * kernel_range + 1e-9
    if test is None:
        assert flagged.sum() <= len(train) // 20
        assert (
            exact
            or expected[flagged & (expected > 1e-6)].sum()
            >= 0.95 * expected[expected > 1e-6].sum()
        )
