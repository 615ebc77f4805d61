"""Evaluate training queries with production settings on held-out data. These tests take minutes."""

import os
from pathlib import Path

import pytest

from riskloom.plans.catalog import QUERIES
from riskloom.plans.sql import load_sql
from tests.compare import assert_same_rows, connect_duckdb
from tests.samples import pairwise_auc

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def large_dir():
    """Return the path of a dataset with enough fraud cases for a tight bound on model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.mark.parametrize(
    ("name", "score", "floor"),
    [
        ("train_fraud_model", "fraud_probability", 0.94),
    ],
)
def test_holdout_auc_meets_minimum(spark, large_dir, name, score, floor):
    assert pairwise_auc(QUERIES[name](spark, large_dir).collect(), score) >= floor


def test_end_to_end_report_reconciles_with_source_records(spark, data_dir):
    report_df = QUERIES["train_publish_detect_report"](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT class_label, count(*), count(*), count(*), sum(features[30])
        FROM ({load_sql("csv_records")})
        GROUP BY class_label
    """)
    assert_same_rows(report_df.select(report_df.columns[:5]), expected.fetchall())
    legit, fraud = sorted(report_df.collect())
    assert legit.alert_count == legit.rejected_count <= 0.03 * legit.record_count
    assert fraud.alert_count == fraud.rejected_count >= 0.7 * fraud.record_count
