"""Tests for factorizing and scoring Gaussian components."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from segmill.functions import gaussians
from segmill.functions.blocks import Block
from segmill.functions.gaussians import expectation_sums, factored, log_scores
from tests.support import weighted_log_densities

FACTOR_AFTER_FORK_SCRIPT = """
import subprocess, sys
import numpy as np
from segmill.functions.gaussians import factored

subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
width = int(sys.argv[1])
factored(1.0, np.zeros(width), np.eye(width) + 0.5)
"""


@pytest.mark.parametrize("width", [1, 2, 7, 150])
def test_scores_stay_accurate_for_nearly_singular_covariances(width):
    points = np.random.default_rng(width).normal(size=(40, width))
    mean = points.mean(axis=0)
    covariance = np.atleast_2d(np.cov(points.T)) + 1e-6 * np.eye(width)
    scores = log_scores(points, [factored(0.3, mean, covariance)])
    np.testing.assert_allclose(
        scores.T, weighted_log_densities(points, [0.3], [mean], [covariance])
    )


@pytest.mark.parametrize("width", [110, 600])
def test_factorization_does_not_hang_after_fork(width):
    command = [sys.executable, "-c", FACTOR_AFTER_FORK_SCRIPT, str(width)]
    subprocess.run(command, cwd=Path(__file__).parents[2], timeout=60, check=True)


def assert_sums_match_reference(block, feature_indices, labels):
    """Check E-step sufficient statistics against a reference mixture built from each label's mean and covariance."""
    points = block.dense()[:, feature_indices]
    num_components = labels.max() + 1
    means = [points[labels == i].mean(axis=0) for i in range(num_components)]
    covariances = [
        np.cov(points[labels == i].T) + 1e-6 * np.eye(len(feature_indices))
        for i in range(num_components)
    ]
    scores = weighted_log_densities(
        points, [1 / num_components] * num_components, means, covariances
    )
    log_densities = np.logaddexp.reduce(scores, axis=1)
    posteriors = np.exp(scores.T - log_densities)
    components = list(
        map(factored, [1 / num_components] * num_components, means, covariances)
    )
    log_likelihood, _, cluster_sizes, posterior_sums, first_moments, second_moments = (
        expectation_sums(block, feature_indices, components)
    )
    assert log_likelihood == pytest.approx(log_densities.sum(), rel=1e-9)
    assert list(cluster_sizes) == list(
        np.bincount(scores.argmax(axis=1), minlength=num_components)
    )
    np.testing.assert_allclose(posterior_sums, posteriors.sum(axis=1))
    for responsibilities, mean, first_moment, second_moment in zip(
        posteriors, means, first_moments, second_moments
    ):
        deviations = points - mean
        np.testing.assert_allclose(
            first_moment, responsibilities @ deviations, atol=1e-6
        )
        np.testing.assert_allclose(
            second_moment,
            (deviations.T * responsibilities @ deviations)[
                np.tri(len(feature_indices), dtype=bool)
            ],
            atol=1e-6,
        )


@pytest.fixture
def scored_pairs(monkeypatch):
    """Record how many (point, component) pairs each ``log_scores`` call scores over all features."""
    pair_counts = []

    def log_scores_spy(points, components):
        pair_counts.append(len(points) * len(components))
        return log_scores(points, components)

    monkeypatch.setattr(gaussians, "log_scores", log_scores_spy)
    return pair_counts


def test_prunes_negligible_components_for_high_dimensional_points(scored_pairs):
    rng = np.random.default_rng(0)
    labels = np.arange(2400) % 6
    points = rng.normal(size=(2400, 150)) + 6 * rng.normal(size=(3, 150))[labels // 2]
    points[labels < 2, :5] = 0
    assert_sums_match_reference(Block.of_numbers(points), np.arange(150), labels)
    assert sum(scored_pairs) == 2 * len(points)


@pytest.mark.parametrize("slots", [range(8), [0, 2, 3, 4, 7], range(5), [5, 6]])
def test_reuses_one_hot_computation_for_rows_with_same_levels(scored_pairs, slots):
    rng = np.random.default_rng(1)
    labels = np.arange(900) % 3
    one_hot_indices = np.array(
        [
            rng.choice([0, 1, 2, 5], 900),
            np.where(labels, rng.choice([3, 4, 5], 900), 3),
        ],
        np.int32,
    )
    block = Block(one_hot_indices, 1e4 + rng.normal(size=(900, 3)) + labels[:, None], 5)
    assert_sums_match_reference(block, np.array(slots), labels)
    assert not scored_pairs
