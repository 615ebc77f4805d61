"""Tests for the linear, clustering and anomaly models against NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pytest

from riskloom.models.companions import cluster_frauds, with_anomaly_score
from riskloom.models.moments import compute_correlations
from riskloom.operators.features import filter_training_rows
from riskloom.operators.messages import decode_messages
from riskloom.plans.detection.queries import anomaly_scores
from riskloom.plans.features.queries import feature_correlations
from riskloom.plans.training.queries import cluster_fraud_patterns, logistic_baseline
from riskloom.schemas import COMPONENTS, FEATURES, LABEL, MESSAGE_ID
from tests.compare import assert_same_rows


def collect_matrix(df, columns):
    return np.array(df.select(*columns).collect(), dtype=float)


def test_correlations_match_numpy_and_are_scale_and_shift_invariant(spark, awkward):
    names = (*FEATURES, LABEL)
    df = filter_training_rows(awkward.history())
    columns = dict(zip(names, collect_matrix(df, names).T))

    def pearson(col_a, col_b):
        both_vary = np.ptp(columns[col_a]) and np.ptp(columns[col_b])
        return (
            float(np.corrcoef(columns[col_a], columns[col_b])[0, 1])
            if both_vary
            else None
        )

    expected = [
        (*pair, len(columns[LABEL]), pearson(*pair)) for pair in combinations(names, 2)
    ]
    assert_same_rows(feature_correlations(spark, awkward.folder), expected)
    rescaled_df = df.withColumns({"v1": df.v1 * 1e-12, "v2": df.v2 + 1e9})
    assert_same_rows(compute_correlations(rescaled_df), expected)


def test_anomaly_scores_use_the_pseudo_inverse(spark, awkward):
    legit = collect_matrix(
        filter_training_rows(awkward.history()).where("class_label = 0"), COMPONENTS
    )
    covariance = np.cov(legit.T, bias=True)
    assert np.linalg.matrix_rank(covariance) < len(COMPONENTS)
    events_df = decode_messages(awkward.messages())
    values = collect_matrix(events_df, [*MESSAGE_ID, *COMPONENTS])
    values = values[np.isfinite(values).all(axis=1)]
    centred = values[:, 2:] - legit.mean(axis=0)
    distances = (centred @ np.linalg.pinv(covariance) * centred).sum(axis=1)

    expected = [
        (int(row[0]), int(row[1]), float(d)) for row, d in zip(values, distances)
    ]
    assert_same_rows(
        anomaly_scores(spark, awkward.folder).drop("transaction_id"), expected
    )
    with pytest.raises(ValueError, match="no legitimate row"):
        with_anomaly_score(events_df, awkward.history().where("class_label = 1"))


def test_logistic_baseline_converges_to_minimum_loss(spark, tables):
    values = collect_matrix(filter_training_rows(tables.history()), [*FEATURES, LABEL])
    features, labels = values[:, :-1], values[:, -1]
    inputs = np.c_[
        np.ones(len(labels)), (features - features.mean(0)) / features.std(0)
    ]
    weights = np.where(labels == 1, (1 - labels).sum() / labels.sum(), 1.0)
    weights /= weights.sum()
    penalty = np.r_[0, np.full(len(FEATURES), 0.005)]

    def loss(coefs):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefs))
            + penalty @ coefs**2
        )

    optimum = np.zeros(len(penalty))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ optimum))
        gradient = inputs.T @ (weights * (probs - labels)) + 2 * penalty * optimum
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + np.diag(
            2 * penalty
        )
        optimum -= np.linalg.solve(hessian, gradient)

    fitted = dict(logistic_baseline(spark, tables.folder).collect())
    assert (
        loss(np.array([fitted[name] for name in ("intercept", *FEATURES)]))
        < loss(optimum) * 1.0001
    )


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, tables):
    result_df = cluster_fraud_patterns(spark, tables.folder).join(
        tables.history(), "row_id"
    )
    values = collect_matrix(
        result_df, ["cluster_no", "cluster_size", "squared_distance", *COMPONENTS]
    )
    assignments = values[:, 0].astype(int) - 1
    points = values[:, 3:]

    def compute_sq_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.square(points[:, None] - centroids).sum(axis=2)

    def compute_kmeans_inertia(seed):
        centroids = points[
            np.random.default_rng(seed).choice(len(points), 4, replace=False)
        ]
        sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
        for _ in range(20):
            sq_distances = compute_sq_distances(sq_distances.argmin(axis=1))
        return sq_distances.min(axis=1).sum()

    sizes = np.bincount(assignments)
    assert len(sizes) == 4 and list(sizes) == sorted(sizes, reverse=True)
    assert (values[:, 1] == sizes[assignments]).all()
    assert values[:, 2] == pytest.approx(compute_sq_distances(assignments).min(axis=1))
    assert values[:, 2].sum() < 1.1 * min(map(compute_kmeans_inertia, range(200)))


def test_cluster_count_is_limited_by_distinct_points(spark):
    df = spark.range(5).selectExpr(
        "id AS row_id",
        "1 AS class_label",
        *[f"double(id > 1) AS {name}" for name in COMPONENTS],
    )
    expected = [
        (0, 2, 2, 0.0),
        (1, 2, 2, 0.0),
        (2, 1, 3, 0.0),
        (3, 1, 3, 0.0),
        (4, 1, 3, 0.0),
    ]
    assert_same_rows(cluster_frauds(df, restarts=2), expected)
