"""CLI command handlers. The first line of each docstring is used as the command's help text."""

import time
from argparse import Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import utc_now
from riskloom.jobs import dashboard, end_to_end, landing, publisher, trainer, upkeep
from riskloom.jobs.rollup import HourlyRollup
from riskloom.models.boosting import BoostingSettings
from riskloom.models.bundles import ModelBundle, ModelRegistry
from riskloom.models.thresholds import read_threshold
from riskloom.operators.evaluation import filter_labelled_predictions
from riskloom.operators.features import filter_training_rows
from riskloom.plans.catalog import QUERIES
from riskloom.sources.csv_files import read_csv_lines
from riskloom.sources.database import Database
from riskloom.sources.folders import Location
from riskloom.sources.store import DecisionStore
from riskloom.sources.tables import read_table
from riskloom.sources.topics import FolderTopic, KafkaTopic, Topic
from riskloom.streaming import alert_joins, arrivals, monitors, retraining, sessions
from riskloom.streaming.detector import Detector
from riskloom.streaming.jobs import StreamJob

TOPIC_MONITORS = {
    "merchants": monitors.merchant_monitor,
    "customers": monitors.customer_monitor,
    "sessions": sessions.session_tracker,
    "resends": arrivals.resend_filter,
    "late-events": arrivals.late_event_flagger,
}
STORE_MONITORS = {
    "kpis": lambda store, output_dir: monitors.kpi_monitor(
        store.transactions.stream(), store.alerts.stream(), output_dir
    ),
    "risk-bands": lambda store, output_dir: monitors.risk_band_monitor(
        store.transactions.stream(), output_dir
    ),
    "volumes": lambda store, output_dir: monitors.volume_monitor(
        store.transactions.stream(), output_dir
    ),
    "followups": lambda store, output_dir: alert_joins.followup_matcher(
        store.alerts.stream(), store.transactions.stream(), output_dir
    ),
}


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    is_parquet = args.input.rstrip("/").endswith(".parquet")
    return (
        read_table(spark, args.input)
        if is_parquet
        else read_csv_lines(spark, args.input)
    )


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    df = _read_input(spark, args)
    if "line_text" not in df.columns:
        return df
    return publisher.parse_numbered_records(df).withColumnRenamed("record_no", "row_id")


def _resolve_clock(args: Namespace) -> datetime:
    return args.clock or utc_now()


def _open_topic(args: Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder, args.partitions, args.file_messages)
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, read_tasks=args.read_tasks)
    raise SystemExit("name the topic with --brokers or --topic-folder")


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(args.trees, args.max_depth, args.learning_rate)


def _load_live_bundle(spark: SparkSession, args: Namespace) -> ModelBundle:
    bundle = ModelRegistry(spark, args.model).live()
    if args.threshold_file:
        return bundle.with_threshold(read_threshold(spark, args.threshold_file))
    return bundle


def _open_existing_store(spark: SparkSession, args: Namespace) -> DecisionStore:
    return DecisionStore(spark, Location(spark, args.store).required("store").path)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.once:
        job.catch_up()
    else:
        job.start(timedelta(seconds=args.interval)).awaitTermination()


def land(spark: SparkSession, args: Namespace) -> None:
    """Land CSV files in a raw zone and load them, quarantining invalid lines."""
    records = landing.land_and_load(_read_input(spark, args), args.output)
    print(f"loaded {records.count():,} records")


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit, evaluate and save a model."""
    evaluation = trainer.train(
        _read_history(spark, args), args.model, _build_boosting_settings(args)
    )
    for report_name in ("summary", "confusion_matrix", "class_report", "ranking"):
        evaluation.read(report_name).show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send labelled CSV records to the topic as JSON events."""
    topic = _open_topic(args)
    publisher.publish(
        publisher.parse_numbered_records(_read_input(spark, args)),
        topic,
        _resolve_clock(args),
    )


def detect(spark: SparkSession, args: Namespace) -> None:
    """Score messages from the topic and store decisions and alerts."""

    def load_bundle() -> ModelBundle:
        return _load_live_bundle(spark, args)

    database = None
    if args.database_url:
        database = Database(spark, args.database_url, insert_rows=args.insert_rows)
    model = load_bundle if args.follow_model else load_bundle()
    detector = Detector(DecisionStore(spark, args.store), model, database)
    _run_streaming_job(
        detector.on_messages(_open_topic(args).stream(spark, args.batch_cap)), args
    )


def learn(spark: SparkSession, args: Namespace) -> None:
    """Continuously retrain on the topic's labelled messages and promote each validated model."""
    messages = _open_topic(args).stream(spark, batch_cap=None)
    history = filter_training_rows(_read_history(spark, args))
    registry = ModelRegistry(spark, args.model)
    job = retraining.learner(
        messages,
        history,
        registry,
        args.output,
        _build_boosting_settings(args),
        args.min_new_labels,
    )
    _run_streaming_job(job, args)


def _refresh_dashboard(spark: SparkSession, args: Namespace) -> dashboard.Reports:
    refresh_args = args.output, _resolve_clock(args)
    if args.tables:
        return dashboard.refresh(
            *[read_table(spark, path) for path in args.tables], *refresh_args
        )
    if args.store:
        return dashboard.refresh_from_store(
            _open_existing_store(spark, args), *refresh_args
        )
    return dashboard.refresh_from_database(
        Database(spark, args.database_url), *refresh_args
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's seven reports, periodically or once."""
    while True:
        _refresh_dashboard(spark, args)["kpi_summary"].show()
        if args.once:
            return
        time.sleep(args.interval)


def monitor_topic(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor on the topic's messages."""
    messages = _open_topic(args).stream(spark, batch_cap=None)
    _run_streaming_job(TOPIC_MONITORS[args.monitor](messages, args.output), args)


def monitor_store(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor on the detector's output."""
    store = _open_existing_store(spark, args)
    _run_streaming_job(STORE_MONITORS[args.monitor](store, args.output), args)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Train, publish, detect and report in one run."""
    lines = _read_input(spark, args)
    end_to_end.run_all(
        lines, args.output, _resolve_clock(args), _build_boosting_settings(args)
    ).show()


def tune_threshold(spark: SparkSession, args: Namespace) -> None:
    """Write the threshold with the best F1 on the stored, labelled decisions."""
    predictions = filter_labelled_predictions(
        _open_existing_store(spark, args).transactions.read()
    )
    trainer.choose_threshold(predictions, args.output).show()


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill decisions for messages the detector will not consume, such as an outage backlog."""
    messages = read_table(spark, args.messages)
    bundle = _load_live_bundle(spark, args)
    store = _open_existing_store(spark, args)
    transactions, alerts = upkeep.append_backlog(
        messages, bundle, store, _resolve_clock(args)
    )
    print(
        f"appended {transactions.count():,} transactions and {alerts.count():,} alerts"
    )


def restore_alerts(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing alerts for rejected payments."""
    store = _open_existing_store(spark, args)
    backfilled = upkeep.backfill_alerts(store.transactions.read(), store.alerts)
    print(f"restored {backfilled.count():,} alerts")


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive transactions by day, deduplicating replayed records."""
    archived = upkeep.archive_transactions(
        _open_existing_store(spark, args).transactions.read(), args.output
    )
    print(f"archived {archived.count():,} payments")


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Merge the store's new batches into the hourly merchant rollup."""
    transactions = _open_existing_store(spark, args).transactions
    print(f"added {HourlyRollup(spark, args.output).catch_up(transactions):,} batches")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
