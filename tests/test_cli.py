"""Tests for the CLI commands, from CSV ingestion to dashboard refresh."""

import json
from itertools import groupby

import pytest

from riskloom.cli import main


@pytest.fixture
def run(spark, tables, tmp_path):
    """Provide a CLI runner that expands ``~`` to a temp directory with input files under ``csv``."""
    (tmp_path / "csv").mkdir()
    for file_id, lines in groupby(
        sorted(tables.csv_lines().collect()), lambda row: row.file_id
    ):
        (tmp_path / f"csv/{file_id}.csv").write_text(
            "\n".join(row.line_text for row in lines)
        )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def test_commands_raise_on_missing_input(run):
    with pytest.raises(FileNotFoundError):
        run("publish --input ~/absent.csv --topic-folder ~/topic")
    with pytest.raises(FileNotFoundError):
        run("detect --model ~/absent --topic-folder ~/topic --store ~/store --once")
    with pytest.raises(FileNotFoundError):
        run("refresh --store ~/absent --output ~/dashboard --once")
