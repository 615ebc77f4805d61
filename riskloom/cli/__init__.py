"""Command-line interface. See ``python -m riskloom COMMAND --help``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.cli.arguments import build_parser
from riskloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.run(spark or build_session(f"riskloom {args.command}", args.master), args)
