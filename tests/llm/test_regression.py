import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalsheet.llm.regression import ScaledSets, fit_logistic, sigmoid


def make_sparse_features(feature_mask, scales):
    return ScaledSets([np.flatnonzero(row) for row in feature_mask], scales)


def make_dense_features(feature_mask, scales):
    return np.column_stack([feature_mask * scales, np.ones(len(feature_mask))])


def test_sparse_products_match_dense_matrix():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((20, 6)) < 0.2
    scales = rng.normal(size=6)
    sparse = make_sparse_features(feature_mask, scales)
    dense = make_dense_features(feature_mask, scales)
    right = rng.normal(size=7)
    left = rng.normal(size=20)
    row_mask = rng.random(20) < 0.5
    assert not feature_mask.any(axis=1).all()
    assert sparse.times(right) == pytest.approx(dense @ right)
    assert sparse.transposed_times(left) == pytest.approx(left @ dense)
    assert sparse.squared_norms() == pytest.approx((dense**2).sum(axis=1))
    assert sparse.where(row_mask).times(right) == pytest.approx(dense[row_mask] @ right)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.sampled_from([0, 0.2]), st.sampled_from([1, 20]))
def test_exact_newton_step_does_not_improve_fit(seed, label_noise, feature_copies):
    rng = np.random.default_rng(seed)
    feature_mask = np.tile(rng.random((80, 6)) < 0.3, feature_copies)
    scales = rng.normal(0, 4, feature_mask.shape[1])
    weights = rng.uniform(0.01, 5, 80)
    labels = (feature_mask[:, 0] ^ (rng.random(80) < label_noise)).astype(int)

    coefficients = fit_logistic(
        make_sparse_features(feature_mask, scales),
        labels,
        weights,
        2.0,
        max_iterations=100,
    )

    dense = make_dense_features(feature_mask, scales)
    penalties = np.diag([2.0] * len(scales) + [0])
    probabilities = sigmoid(dense @ coefficients)
    gradient = dense.T @ (weights * (probabilities - labels)) + penalties @ coefficients
    hessian = (
        dense.T * (weights * probabilities * (1 - probabilities)) @ dense + penalties
    )
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-2


def test_intercept_equals_weighted_log_odds_without_features():
    features = make_sparse_features(np.zeros((4, 2)), np.ones(2))
    labels = np.array([0, 0, 0, 1])
    coefficients = fit_logistic(
        features, labels, np.array([1.0, 1, 1, 6]), 1.0, max_iterations=20
    )
    assert coefficients == pytest.approx([0, 0, math.log(2)], abs=1e-4)
    assert fit_logistic(features, labels, np.ones(4), 1.0, max_iterations=1) is None


def test_sigmoid_does_not_overflow_on_large_margins():
    with np.errstate(over="raise"):
        assert sigmoid(np.array([-np.inf, -1e4, 0, 1e4])).tolist() == [0, 0, 0.5, 1]
