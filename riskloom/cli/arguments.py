"""The commands' settings."""

import os
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime

from riskloom.cli import commands
from riskloom.models.boosting import FULL_MODEL
from riskloom.plans.catalog import QUERIES
from riskloom.sources.database import DEFAULT_INSERT_ROWS
from riskloom.sources.topics import (
    DEFAULT_MAX_BATCH_SIZE,
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
)
from riskloom.streaming.jobs import DEFAULT_INTERVAL
from riskloom.streaming.retraining import MIN_NEW_LABELS


def _number(parser: ArgumentParser, flag: str, default: float, meaning: str) -> None:
    parser.add_argument(
        flag, type=type(default), default=default, help=f"{meaning} ({default})"
    )


def _input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a CSV file or folder, or a .parquet table"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="where to write")


def _model(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, help="the folder of the model registry"
    )


def _threshold(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold-file", help="a JSON file that overrides the model's threshold"
    )


def _store(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="the detector's folder")


def _clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="an ISO time to use as now"
    )


def _boosting(parser: ArgumentParser) -> None:
    _number(parser, "--trees", FULL_MODEL.trees, "the number of trees")
    _number(parser, "--max-depth", FULL_MODEL.max_depth, "their depth")
    _number(
        parser,
        "--learning-rate",
        FULL_MODEL.learning_rate,
        "the weight of each further tree",
    )


def _topic(parser: ArgumentParser) -> None:
    brokers = os.environ.get("RISKLOOM_BROKERS")
    topic = os.environ.get("RISKLOOM_TOPIC", DEFAULT_TOPIC)
    parser.add_argument(
        "--brokers", default=brokers, help="Kafka brokers (RISKLOOM_BROKERS)"
    )
    parser.add_argument(
        "--topic", default=topic, help="the Kafka topic (RISKLOOM_TOPIC)"
    )
    parser.add_argument(
        "--read-tasks", type=int, help="the least number of tasks that read Kafka"
    )
    parser.add_argument("--topic-folder", help="a folder to use in place of Kafka")
    _number(
        parser, "--partitions", DEFAULT_PARTITIONS, "the partitions of a topic folder"
    )
    _number(
        parser,
        "--file-messages",
        DEFAULT_MAX_BATCH_SIZE,
        "a new one's file size, 0 for any",
    )


def _repeating(parser: ArgumentParser) -> None:
    _number(
        parser, "--interval", DEFAULT_INTERVAL.total_seconds(), "seconds between runs"
    )
    parser.add_argument(
        "--once", action="store_true", help="handle what is there now, then stop"
    )


def _detector(parser: ArgumentParser) -> None:
    _number(
        parser,
        "--batch-cap",
        DEFAULT_MAX_BATCH_SIZE,
        "messages per batch, 0 for any number",
    )
    parser.add_argument(
        "--follow-model", action="store_true", help="reload the model every batch"
    )
    parser.add_argument(
        "--database-url", help="a JDBC address to append both tables to as well"
    )
    _number(parser, "--insert-rows", DEFAULT_INSERT_ROWS, "rows per database insert")


def _result_tables(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="the detector's folder")
    source.add_argument(
        "--tables", nargs=2, metavar=("TRANSACTIONS", "ALERTS"), help="Parquet"
    )
    source.add_argument("--database-url", help="a JDBC address")


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def build_parser() -> ArgumentParser:
    """The parser of all commands. Its result has the chosen command's function as ``run``."""
    parser = ArgumentParser(
        prog="riskloom", description="Payment-risk analytics on Spark."
    )
    parser.add_argument("--master", help="a Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = _get_docstring_summary(run)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for add_settings in groups:
            add_settings(subparser)
        return subparser

    command(commands.land, _input, _output)
    command(commands.train, _input, _model, _boosting)
    command(commands.publish, _input, _topic, _clock)
    command(commands.detect, _model, _threshold, _store, _topic, _repeating, _detector)
    command(commands.refresh, _result_tables, _output, _clock, _repeating)
    command(commands.run_all, _input, _output, _clock, _boosting)
    learn = command(
        commands.learn, _input, _model, _output, _topic, _repeating, _boosting
    )
    _number(
        learn,
        "--min-new-labels",
        MIN_NEW_LABELS,
        "the new labels that a refit waits for",
    )
    on_topic = command(commands.monitor_topic, _topic, _output, _repeating)
    on_topic.add_argument("monitor", choices=commands.TOPIC_MONITORS)
    on_store = command(commands.monitor_store, _store, _output, _repeating)
    on_store.add_argument("monitor", choices=commands.STORE_MONITORS)
    command(commands.tune_threshold, _store, _output)
    catch_up = command(commands.catch_up, _model, _threshold, _store, _clock)
    catch_up.add_argument(
        "--messages", required=True, help="a Parquet table of messages"
    )
    command(commands.restore_alerts, _store)
    command(commands.archive, _store, _output)
    command(commands.rollup, _store, _output)

    query = command(commands.query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("--data", required=True, help="the folder of tables")
    query.add_argument(
        "--output", help="a new Parquet folder; else the first rows are shown"
    )
    query.epilog = "\n".join(
        f"{name:31}{_get_docstring_summary(run)}" for name, run in QUERIES.items()
    )
    return parser
