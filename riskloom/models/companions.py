"""Simpler auxiliary models used to validate and interpret the boosted trees."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import all_finite
from riskloom.models.boosting import TrainingSet, laid_out
from riskloom.models.moments import Moments
from riskloom.models.splits import DEFAULT_SEED
from riskloom.operators.features import (
    feature_array,
    is_fraud,
    is_labelled,
    filter_training_rows,
)
from riskloom.schemas import COMPONENTS, FEATURES, LABEL
from riskloom.sources.tables import small_table
from riskloom.workspace import checkpointed, run_concurrently


def fit_logistic_regression(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit a class-weighted logistic regression on standardized features; return one row per term.

    The objective is the weighted mean log loss plus ``l2_penalty`` times the sum of squared
    coefficients.
    """
    regression = LogisticRegression(
        weightCol="weight", regParam=2 * l2_penalty, standardization=False, maxIter=500
    )
    model = regression.fit(TrainingSet.of(df).examples)
    terms = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray())),
    }
    return small_table(
        df.sparkSession,
        "term_name string, coefficient double",
        [{"term_name": name, "coefficient": value} for name, value in terms.items()],
    )


def calibrate_scores(transactions: DataFrame) -> DataFrame:
    """Calibrate risk scores (0 to 100) to fraud probabilities using isotonic regression.

    Least squares over all rows is equivalent to least squares over each score's fraud rate,
    weighted by row count, so the fit needs at most 101 aggregated rows.
    """
    scores = checkpointed(
        transactions.where(is_labelled() & F.col("risk_score").between(0, 100))
        .groupBy("risk_score")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.avg(LABEL).alias("label"),
        )
        .withColumn("features", F.col("risk_score").cast("double"))
    )
    regression = IsotonicRegression(
        weightCol="row_count", predictionCol="calibrated_probability"
    )
    return regression.fit(scores).transform(scores).drop("label", "features")


def with_anomaly_score(events: DataFrame, history: DataFrame) -> DataFrame:
    """Filter to events with finite components and add an ``anomaly_score`` column.

    The score is the squared Mahalanobis distance from the legitimate payments in ``history``.
    """
    legit_moments = Moments.of(
        filter_training_rows(history).where(~is_fraud()), COMPONENTS
    )
    if not legit_moments.row_count:
        raise ValueError("there is no legitimate row to learn from")
    valid_events = events.where(all_finite(COMPONENTS))
    return valid_events.withColumn("anomaly_score", legit_moments.squared_distance())


def _fit_best_kmeans(points: DataFrame, k: int, restarts: int, seed: int) -> DataFrame:
    """Run k-means several times and add the best model's ``prediction`` to the points.

    A single run can converge to a poor local optimum, especially with outliers.
    """
    # MLlib fails if k is 1 or exceeds the number of distinct points.
    k = len(points.select("point").distinct().take(k))
    if k < 2:
        return points.withColumn("prediction", F.lit(0))

    def fit(seed_offset: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + seed_offset, initSteps=k, maxIter=100).fit(
            points
        )

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    models = run_concurrently(
        points.sparkSession, [partial(fit, i) for i in range(restarts)]
    )
    return min(models, key=selection_key).transform(points)


def cluster_frauds(
    history: DataFrame,
    num_clusters: int = 4,
    restarts: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-means on the components of confirmed frauds, numbering clusters by descending size."""
    frauds = history.where(is_fraud() & all_finite(COMPONENTS))
    points = frauds.select("row_id", feature_array(COMPONENTS).alias("point"))
    points = checkpointed(laid_out(points, frauds.count()))
    points = points.withColumn("features", array_to_vector("point"))
    assignments = _fit_best_kmeans(points, num_clusters, restarts, seed)
    rank_window = Window.orderBy(F.desc("cluster_size"), "first_row")
    summaries = (
        assignments.groupBy("prediction")
        .agg(
            F.count("*").alias("cluster_size"),
            F.min("row_id").alias("first_row"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
        )
        .withColumn("cluster_no", F.row_number().over(rank_window))
    )
    distance_sql = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(COMPONENTS))
    )
    # Broadcast the summaries, which have only one row per cluster.
    return assignments.join(F.broadcast(summaries), "prediction").select(
        "row_id",
        "cluster_no",
        "cluster_size",
        F.expr(distance_sql).alias("squared_distance"),
    )
