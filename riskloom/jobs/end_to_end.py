"""End-to-end pipeline: train, publish, detect and report in one run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import sum_or_zero
from riskloom.jobs.publisher import parse_numbered_records, publish
from riskloom.jobs.trainer import train
from riskloom.models.boosting import FULL_MODEL, BoostingSettings
from riskloom.models.bundles import ModelRegistry
from riskloom.operators.groups import union_named
from riskloom.operators.kpis import rejected_count
from riskloom.operators.messages import decode_messages
from riskloom.schemas import LABEL
from riskloom.sources.store import DecisionStore
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.detector import Detector


def run_all(
    lines: DataFrame,
    output_dir: str,
    event_time: datetime,
    settings: BoostingSettings = FULL_MODEL,
) -> DataFrame:
    """Run the full pipeline on CSV lines and return each stage's row count by class label.

    Stages exchange data via ``output_dir/model``, ``output_dir/topic`` and ``output_dir/store``.
    """
    spark = lines.sparkSession
    model_dir = f"{output_dir}/model"
    topic = FolderTopic(f"{output_dir}/topic", file_messages=None)
    store = DecisionStore(spark, f"{output_dir}/store")

    records = parse_numbered_records(lines)
    train(records.withColumnRenamed("record_no", "row_id"), model_dir, settings)
    publish(records, topic, event_time)
    detector = Detector(store, ModelRegistry(spark, model_dir).live())
    detector.on_messages(topic.stream(spark, batch_cap=None)).catch_up()

    stage_dfs = {
        "record": records.select(LABEL),
        "message": decode_messages(topic.read(spark), [LABEL]).select(LABEL),
        "stored": store.transactions.read().select(
            LABEL, "amount", "status", "risk_score"
        ),
        "alert": store.alerts.read().select(LABEL),
    }
    count_exprs = {
        name: F.count_if(F.col("stage") == name).alias(f"{name}_count")
        for name in stage_dfs
    }
    return (
        union_named(stage_dfs, "stage")
        .groupBy(LABEL)
        .agg(
            count_exprs["record"],
            count_exprs["message"],
            count_exprs["stored"],
            sum_or_zero("amount").alias("stored_amount"),
            rejected_count(),
            count_exprs["alert"],
            F.avg("risk_score").alias("avg_risk"),
        )
    )
