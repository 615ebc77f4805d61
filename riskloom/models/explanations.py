"""Per-event feature attributions and global feature importance for a model bundle."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    double_array,
    prevent_filter_pushdown,
    named_struct,
)
from riskloom.functions.decisions import REJECTED
from riskloom.models.bundles import ModelBundle
from riskloom.models.scoring import logistic, margins_with_each_replaced, with_decisions
from riskloom.models.splits import DEFAULT_SEED, ClassCounts
from riskloom.operators.features import feature_array, feature_name, is_fraud
from riskloom.operators.groups import fill_missing_keys
from riskloom.operators.ordering import number_rows
from riskloom.operators.ranking import area_under_roc, score_ladder
from riskloom.schemas import FEATURES, LABEL, MESSAGE_ID
from riskloom.workspace import task_count

# Index of the unmodified row's margin in the output of margins_with_each_replaced.
_BASELINE_INDEX = len(FEATURES)
_DRAWS_PER_TASK = 5_000


def rejection_reasons(
    events: DataFrame, bundle: ModelBundle, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features that increased each rejected event's margin the most.

    A feature's ``effect`` is the drop in margin when only that feature is replaced by its mean.
    """
    margins = margins_with_each_replaced(
        bundle, F.col("values"), double_array(bundle.scaler.means)
    )
    rejected = (
        with_decisions(events, bundle)
        .where(F.col("status") == REJECTED)
        .select(*MESSAGE_ID, feature_array().alias("values"))
        .select("*", prevent_filter_pushdown(margins).alias("margins"))
    )
    deltas = F.transform(
        F.slice("margins", 1, len(FEATURES)),
        lambda margin, i: named_struct(
            change=margin - F.col("margins")[_BASELINE_INDEX], feature_no=i
        ),
    )
    top_reasons = F.posexplode(F.slice(F.sort_array(deltas), 1, top_n)).alias(
        "place", "reason"
    )
    return rejected.select(*MESSAGE_ID, "values", top_reasons).select(
        *MESSAGE_ID,
        (F.col("place") + 1).alias("rank_no"),
        feature_name("reason.feature_no").alias("feature_name"),
        F.col("values")[F.col("reason.feature_no")].alias("feature_value"),
        (0.0 - F.col("reason.change")).alias("effect"),
    )


def permutation_importance(
    df: DataFrame, bundle: ModelBundle, draws: int = 48, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in ROC AUC on training rows when each feature is permuted.

    Averaged over all permutations, each row takes the feature from a uniformly sampled donor row.
    The minority class limits the estimate's precision, so each of its rows gets ``draws`` donors,
    and majority-class rows get just enough to reach the same total. All 30 features share one join
    and one scoring pass.
    """
    indexed, row_count = number_rows(
        df.select("row_id", LABEL, feature_array().alias("values")),
        ["row_id"],
        "no",
        start=0,
    )
    counts = ClassCounts.of(indexed)
    legit_draws, fraud_draws = (
        max(1, math.ceil(draws * min(counts) / max(n, 1))) for n in counts
    )
    row_draws = F.when(is_fraud(), fraud_draws).otherwise(legit_draws)
    donor_index = F.pmod(
        F.xxhash64(F.lit(seed), "no", "draw"), F.lit(max(row_count, 1))
    )
    num_partitions = task_count(
        df.sparkSession,
        legit_draws * counts.legit + fraud_draws * counts.fraud,
        _DRAWS_PER_TASK,
    )
    pairs = (
        indexed.withColumn("draw", F.explode(F.sequence(F.lit(1), row_draws)))
        .select(LABEL, "values", donor_index.alias("no"))
        .repartition(num_partitions, "no")
        .join(indexed.select("no", F.col("values").alias("donor")), "no")
    )

    margins = margins_with_each_replaced(bundle, F.col("values"), F.col("donor"))
    predictions = pairs.select(
        LABEL, F.posexplode(margins).alias("feature_no", "margin")
    )
    predictions = predictions.withColumn("fraud_probability", logistic("margin"))
    auc_by_feature = (
        score_ladder(predictions, ["feature_no"])
        .groupBy("feature_no")
        .agg(area_under_roc().alias("shuffled_auc"))
    )

    # Unpartitioned windows are safe here because there is only one row per feature.
    is_baseline = F.col("feature_no") == _BASELINE_INDEX
    base_auc = F.max(F.when(is_baseline, F.col("shuffled_auc"))).over(
        Window.partitionBy()
    )
    rank_window = Window.orderBy(F.desc("importance"), "feature_no")
    return (
        fill_missing_keys(auc_by_feature, "feature_no", range(_BASELINE_INDEX + 1))
        .withColumn("base_auc", base_auc)
        .where(~is_baseline)
        .withColumn("importance", F.col("base_auc") - F.col("shuffled_auc"))
        .select(
            feature_name().alias("feature_name"),
            "base_auc",
            "shuffled_auc",
            "importance",
            F.row_number().over(rank_window).alias("rank_no"),
        )
    )
