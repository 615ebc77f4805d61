"""Training job: split, scale, fit, evaluate and save."""

import logging

from pyspark.sql import DataFrame

from riskloom.functions.decisions import predicted_label
from riskloom.models.boosting import FULL_MODEL, BoostingSettings, TrainingSet
from riskloom.models.bundles import ModelRegistry
from riskloom.models.scoring import with_probabilities
from riskloom.models.splits import DEFAULT_TEST_PERCENT, Shuffled
from riskloom.models.thresholds import read_threshold, write_threshold
from riskloom.operators.evaluation import (
    build_classification_report,
    compute_confusion_matrix,
    evaluate_threshold,
)
from riskloom.operators.features import filter_training_rows
from riskloom.operators.ranking import best_f1_threshold, ranking_quality
from riskloom.schemas import FEATURES, LABEL
from riskloom.sources.outputs import Snapshot
from riskloom.sources.tables import small_table
from riskloom.workspace import checkpointed

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "model_version bigint, row_count bigint, legit_count bigint, fraud_count bigint, "
    "held_out_count bigint, fraud_weight double"
)


def train(
    history_df: DataFrame,
    model_dir: str,
    settings: BoostingSettings = FULL_MODEL,
    test_percent: int = DEFAULT_TEST_PERCENT,
) -> Snapshot:
    """Fit a model on a stratified split of ``history_df`` and publish it as the active version.

    If the saved model does not reproduce the fitted model's test scores, the previous version
    stays active. Returns the evaluation snapshot published under ``model_dir/evaluation``: a
    ``summary``, the reloaded model's test set ``predictions``, and their ``confusion_matrix``,
    ``class_report`` and ``ranking``.
    """
    spark = history_df.sparkSession
    shuffled = Shuffled(
        filter_training_rows(history_df).select("row_id", *FEATURES, LABEL),
        settings.seed,
    )
    class_counts = shuffled.counts
    test_counts = class_counts.share_of_total(test_percent)
    train_df, test_df = shuffled.train_and_test(test_counts)
    training_set = TrainingSet.of(train_df)
    summary = {
        "row_count": sum(class_counts),
        "legit_count": class_counts.legit,
        "fraud_count": class_counts.fraud,
        "held_out_count": sum(test_counts),
        "fraud_weight": training_set.counts.fraud_weight,
    }
    log.info("training on %s", summary)

    bundle = training_set.boosted_trees(settings).checked_bundle(test_df)
    predictions_df = checkpointed(
        with_probabilities(test_df, fraud_probability=bundle)
        .select("row_id", LABEL, "fraud_probability")
        .withColumn("predicted_label", predicted_label("fraud_probability"))
    )
    summary["model_version"] = ModelRegistry(spark, model_dir).publish(bundle)

    evaluation = Snapshot(spark, f"{model_dir}/evaluation")
    evaluation.publish(
        {
            "summary": small_table(spark, _SUMMARY_SCHEMA, [summary]),
            "predictions": predictions_df,
            "confusion_matrix": compute_confusion_matrix(predictions_df),
            "class_report": build_classification_report(predictions_df),
            "ranking": ranking_quality(predictions_df),
        }
    )
    return evaluation


def choose_threshold(predictions_df: DataFrame, threshold_path: str) -> DataFrame:
    """Save the threshold that maximizes F1 for the detector, then read it back and evaluate it."""
    spark = predictions_df.sparkSession
    write_threshold(spark, threshold_path, best_f1_threshold(predictions_df))
    return evaluate_threshold(predictions_df, read_threshold(spark, threshold_path))
