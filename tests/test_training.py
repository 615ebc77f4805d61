"""Tests for data splitting, boosted tree training and model selection, evaluated on held-out data."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from riskloom.jobs.trainer import train
from riskloom.models.thresholds import read_threshold, write_threshold
from riskloom.operators.features import filter_training_rows
from tests.samples import amount_bundle


@pytest.fixture(scope="module")
def usable(tables):
    return filter_training_rows(tables.history())


def test_threshold_file_writes_are_atomic(spark, tmp_path):
    path = str(tmp_path / "threshold.json")
    observed_thresholds = set()
    write_threshold(spark, path, 0.1)
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            lambda: [write_threshold(spark, path, t) for t in [0.25, 0.1] * 50]
        )
        while not write_future.done():
            observed_thresholds.add(read_threshold(spark, path))
    write_future.result()
    assert observed_thresholds == {0.1, 0.25}

    (tmp_path / "empty.json").touch()
    with pytest.raises(ValueError, match="is empty"):
        read_threshold(spark, str(tmp_path / "empty.json"))
