"""Tests for model bundles, the registry and scoring, using node-by-node tree traversal as the reference."""

import math
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models.bundles import ModelBundle, ModelRegistry, Tree
from riskloom.models.explanations import permutation_importance
from riskloom.models.forest import Forest
from riskloom.models.scoring import with_decisions
from riskloom.models.thresholds import parse_threshold, read_threshold, write_threshold
from riskloom.operators.features import filter_complete_rows, filter_training_rows
from riskloom.schemas import FEATURES
from tests.samples import (
    UNIT_SCALER,
    amount_bundle,
    logistic,
    pairwise_auc,
    reference_margin,
)


@pytest.mark.parametrize("tree_count", [1, 300])
def test_forest_margins_match_reference_traversal(tree_count):
    rng = Random(tree_count)
    grid = [-math.inf, -1.0, -0.0, 0.0, 0.5, 1.0, math.inf]
    trees = tuple(
        Tree(
            split_feature=rng.choices(range(28), k=31),
            split_value=rng.choices(grid, k=31),
            leaf_value=rng.sample(range(99), 32),
        )
        for _ in range(tree_count)
    )
    bundle = ModelBundle(UNIT_SCALER, trees)
    rows, replacements = (
        np.array([rng.choices(grid, k=30) for _ in range(12)]) for _ in range(2)
    )
    forest = Forest(*bundle.tree_arrays())

    assert forest.margins(rows).tolist() == [
        reference_margin(bundle, row) for row in rows
    ]
    assert forest.margins_with_each_replaced(rows, replacements).tolist() == [
        [
            reference_margin(bundle, np.where(np.arange(30) == idx, replacement, row))
            for idx in range(31)
        ]
        for row, replacement in zip(rows, replacements)
    ]


def test_string_features_are_cast_to_numeric(spark):
    amount_col = F.explode(F.lit(["250", " 5 ", "n/a", "NaN"])).alias("amount")
    features_df = spark.range(1).select(
        *[F.lit(0).alias(name) for name in FEATURES[:-1]], amount_col
    )
    scored_df = with_decisions(filter_complete_rows(features_df), amount_bundle())
    probabilities = dict(scored_df.select("amount", "fraud_probability").collect())
    assert probabilities == pytest.approx({250.0: logistic(3), 5.0: logistic(-3)})
    with pytest.raises(ValueError, match="v2, v9"):
        with_decisions(features_df.drop("v2", "v9"), amount_bundle())


@pytest.mark.parametrize(
    "trees",
    [
        (),
        (Tree([0] * 15, [0.0] * 15, [0.0] * 16),),
        (Tree([30] * 31, [0.0] * 31, [0.0] * 32),),
        (Tree([0] * 31, [None] * 31, [0.0] * 32),),
        (Tree([0] * 31, [math.nan] * 31, [0.0] * 32),),
    ],
)
def test_bundle_rejects_missing_or_invalid_trees(trees):
    with pytest.raises(ValueError, match="tree"):
        ModelBundle(UNIT_SCALER, trees)


def test_registry_retains_all_versions_and_serves_latest(spark, folder, live_bundle):
    registry = ModelRegistry(spark, folder)
    with pytest.raises(FileNotFoundError, match="no saved scaler"):
        registry.live()
    second_bundle = amount_bundle().with_threshold(0.1 + 0.2)
    assert registry.publish(live_bundle) == registry.previous().version == 1
    assert (registry.publish(second_bundle), registry.previous().version) == (2, 1)
    assert registry.with_trees() == [
        replace(live_bundle, version=1),
        replace(second_bundle, version=2),
    ]
    assert registry.live().threshold == 0.1 + 0.2


def test_live_version_without_trees_raises(spark, awkward, folder):
    for name, condition in (
        ("model_bundles", "true"),
        ("model_trees", "model_version = 3"),
    ):
        filtered_df = spark.read.parquet(awkward.path(name)).where(condition)
        filtered_df.write.parquet(f"{folder}/{name}.parquet")
    registry = ModelRegistry(spark, folder)
    assert [bundle.version for bundle in registry.with_trees()] == [3]
    with pytest.raises(ValueError, match="version 7 has no trees"):
        registry.live()


def test_threshold_file_is_optional(spark, folder):
    path = f"{folder}/threshold.json"
    assert read_threshold(spark, path) == parse_threshold('{"Threshold": 0.2}') == 0.70
    for threshold in (1 / 3, 1e-7):
        write_threshold(spark, path, threshold)
        assert read_threshold(spark, path) == threshold
    with pytest.raises(ValueError, match="JSON object"):
        parse_threshold("[0.5]")


def test_permutation_importance_approximates_all_pairs_mean(spark, awkward):
    bundle = ModelRegistry(spark, awkward.folder).live()
    training_df = filter_training_rows(awkward.history())
    rows = training_df.collect()
    features = np.array([[row[name] for name in FEATURES] for row in rows])
    is_fraud = np.array([row.class_label == 1 for row in rows])
    scores = [
        {
            "class_label": row.class_label,
            "margin": reference_margin(bundle, feature_vector),
        }
        for row, feature_vector in zip(rows, features)
    ]
    scaled = (features - bundle.scaler.means) / bundle.scaler.divisors
    all_pairs = np.repeat(scaled, len(rows), axis=0), np.tile(scaled, (len(rows), 1))
    margins = Forest(*bundle.tree_arrays()).margins_with_each_replaced(*all_pairs)
    pair_is_fraud = np.repeat(is_fraud, len(rows))

    result = {
        row.feature_name: row
        for row in permutation_importance(training_df, bundle).collect()
    }
    for idx, name in enumerate(FEATURES):
        fraud = margins[pair_is_fraud, idx]
        legit = np.sort(margins[~pair_is_fraud, idx])
        concordant_counts = (
            legit.searchsorted(fraud, "left") + legit.searchsorted(fraud, "right")
        ) / 2
        tolerance = 0.2 / math.sqrt(is_fraud.sum())
        assert result[name].shuffled_auc == pytest.approx(
            concordant_counts.mean() / len(legit), abs=tolerance
        )
        assert result[name].base_auc == pytest.approx(pairwise_auc(scores, "margin"))
    assert result["amount"].importance == 0
    ranked_features = sorted(FEATURES, key=lambda name: -result[name].importance)
    assert [result[name].rank_no for name in ranked_features] == list(range(1, 31))
