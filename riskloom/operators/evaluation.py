"""Classification metrics at fixed probability cutoffs.

``predictions`` must have a ``class_label`` of 0 or 1 and a ``fraud_probability`` in [0, 1];
use :func:`filter_labelled_predictions` to select those rows. Each report is a single-pass
aggregation with a fixed-size result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import explode_structs, named_struct
from riskloom.functions.decisions import (
    DEFAULT_THRESHOLD,
    EVALUATION_CUTOFF,
    has_probability,
    predicted_label,
)
from riskloom.functions.numbers import finite_or_null, ratio_or_zero
from riskloom.operators.features import is_fraud, is_labelled
from riskloom.operators.groups import fill_missing_keys
from riskloom.schemas import LABEL


def filter_labelled_predictions(df: DataFrame) -> DataFrame:
    """Return rows that have both a ground-truth label and a valid probability."""
    return df.where(is_labelled() & has_probability())


def _confusion_counts(predicted_fraud: Column) -> dict[str, Column]:
    return {
        "tp": F.count_if(is_fraud() & predicted_fraud),
        "fp": F.count_if(~is_fraud() & predicted_fraud),
        "fn": F.count_if(is_fraud() & ~predicted_fraud),
        "tn": F.count_if(~is_fraud() & ~predicted_fraud),
    }


def _confusion_counts_at_cutoff(predictions: DataFrame, cutoff: float) -> DataFrame:
    counts = _confusion_counts(predicted_label("fraud_probability", cutoff) == 1)
    return predictions.agg(*[count.alias(name) for name, count in counts.items()])


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall, or 0 if it is undefined."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def compute_confusion_matrix(
    predictions: DataFrame, cutoff: float = EVALUATION_CUTOFF
) -> DataFrame:
    """Return one row for each of the four confusion matrix cells."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return _confusion_counts_at_cutoff(predictions, cutoff).select(
        explode_structs(
            named_struct(
                class_label=F.lit(actual),
                predicted_label=F.lit(predicted),
                row_count=name,
            )
            for name, (actual, predicted) in cells.items()
        )
    )


def build_classification_report(
    predictions: DataFrame, cutoff: float = EVALUATION_CUTOFF
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    legit_count, fraud_count = tn + fp, tp + fn
    total = legit_count + fraud_count
    class_metrics = {
        "precision_score": (ratio_or_zero(tn, tn + fn), ratio_or_zero(tp, tp + fp)),
        "recall_score": (
            ratio_or_zero(tn, legit_count),
            ratio_or_zero(tp, fraud_count),
        ),
        "f1_score": (f1_score(tn, fn, fp), f1_score(tp, fp, fn)),
    }

    def build_row(
        name: str, support: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        scores = {
            metric: combine(*class_scores)
            for metric, class_scores in class_metrics.items()
        }
        accuracy = ratio_or_zero(tp + tn, total)
        return named_struct(
            report_row=F.lit(name), **scores, support=support, accuracy=accuracy
        )

    def weighted_average(legit_score: Column, fraud_score: Column) -> Column:
        return ratio_or_zero(
            legit_score * legit_count + fraud_score * fraud_count, total
        )

    report_rows = [
        build_row("0", legit_count, lambda legit_score, _: legit_score),
        build_row("1", fraud_count, lambda _, fraud_score: fraud_score),
        build_row(
            "macro avg",
            total,
            lambda legit_score, fraud_score: (legit_score + fraud_score) / 2,
        ),
        build_row("weighted avg", total, weighted_average),
    ]
    return _confusion_counts_at_cutoff(predictions, cutoff).select(
        explode_structs(report_rows)
    )


def evaluate_threshold(predictions: DataFrame, threshold: float) -> DataFrame:
    """Return one row of metrics at ``threshold``, with the default threshold's F1 as a baseline."""
    counts = _confusion_counts(F.col("fraud_probability") >= threshold)
    default_counts = _confusion_counts(F.col("fraud_probability") >= DEFAULT_THRESHOLD)
    return predictions.agg(
        F.lit(threshold).alias("threshold"),
        *[counts[name].alias(name) for name in ("tp", "fp", "fn")],
        f1_score(counts["tp"], counts["fp"], counts["fn"]).alias("f1_score"),
        f1_score(
            default_counts["tp"], default_counts["fp"], default_counts["fn"]
        ).alias("default_f1"),
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and caught, missed and blocked amounts at thresholds of 0-100%.

    Each row is bucketed once, by the highest threshold that rejects it. Cumulative sums over
    the 101 buckets then give the totals for every threshold.
    """
    probability = F.col("fraud_probability")
    # Floating-point error can push p * 100 across an integer, so compare with the threshold itself.
    nearest_pct = F.rint(probability * 100).cast("int")
    highest_pct = nearest_pct - (probability < nearest_pct / 100).cast("int")
    buckets = predictions.groupBy(highest_pct.alias("threshold_pct")).agg(
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(~is_fraud()).alias("legit"),
        F.sum(F.when(is_fraud(), finite_or_null("amount"))).alias("fraud_amount"),
        F.sum(F.when(~is_fraud(), finite_or_null("amount"))).alias("legit_amount"),
    )

    threshold_window = Window.orderBy("threshold_pct")
    rejected_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    approved_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        "tp": F.sum("frauds").over(rejected_window),
        "fp": F.sum("legit").over(rejected_window),
        "fn": F.sum("frauds").over(approved_window),
        "tn": F.sum("legit").over(approved_window),
        "caught_amount": F.sum("fraud_amount").over(rejected_window),
        "missed_amount": F.sum("fraud_amount").over(approved_window),
        "blocked_amount": F.sum("legit_amount").over(rejected_window),
    }
    return fill_missing_keys(buckets, "threshold_pct", range(101)).select(
        "threshold_pct",
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items()],
    )


def compute_calibration_bins(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with the observed fraud rate in equal-width bins."""
    probability = F.col("fraud_probability")
    bin_no = F.least((probability * num_bins).cast("int"), F.lit(num_bins - 1))
    error = probability - F.col(LABEL)
    bin_stats = predictions.groupBy(bin_no.alias("bin_no")).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_fraud()).alias("fraud_count"),
        F.avg(probability).alias("mean_probability"),
        F.avg(LABEL).alias("fraud_share"),
        F.avg(error * error).alias("brier_score"),
    )
    return fill_missing_keys(bin_stats, "bin_no", range(num_bins)).fillna(
        0, ["row_count", "fraud_count"]
    )
