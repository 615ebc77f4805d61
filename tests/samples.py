"""Test data builders and reference implementations. All payments, IDs and messages are synthetic."""

import json
import math
from datetime import datetime, timedelta

from riskloom.models.bundles import ModelBundle, Tree
from riskloom.models.scaler import Scaler
from riskloom.operators.records import CSV_HEADER
from riskloom.schemas import ALERT_SCHEMA, FEATURES, MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.tables import small_table

START = datetime(2025, 5, 21)
CLOCK = datetime(2025, 5, 24)
HEADER = ",".join(CSV_HEADER)
UNIT_SCALER = Scaler((0.0,) * 30, (1.0,) * 30)
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def csv_line(time="1", amount="2.5", label="0") -> str:
    return ",".join([time, *["0"] * 28, amount, label])


def event_json(**fields) -> bytes:
    """Return a complete JSON-encoded event whose unspecified fields default to 0."""
    return json.dumps({**dict.fromkeys(CSV_HEADER, 0), **fields}).encode()


def amount_bundle(threshold: float = 100.0, version: int = 1) -> ModelBundle:
    """Build a model that rejects exactly the amounts >= ``threshold``, with a risk score of 95."""
    tree = Tree(
        [FEATURES.index("amount")] * 31, [threshold] * 31, [-3.0] * 16 + [3.0] * 16
    )
    return ModelBundle(UNIT_SCALER, (tree,), version=version)


def reference_margin(bundle: ModelBundle, features) -> float:
    """Compute the raw margin by traversing each tree and summing the leaf values."""
    scaler = bundle.scaler
    scaled = [
        (x - mean) / (std or 1)
        for x, mean, std in zip(features, scaler.means, scaler.deviations)
    ]
    margin = 0.0
    for tree in bundle.trees:
        node = 0
        while node < 31:
            goes_left = scaled[tree.split_feature[node]] < tree.split_value[node]
            node = 2 * node + (1 if goes_left else 2)
        margin += tree.leaf_value[node - 31]
    return margin


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def pairwise_auc(rows, score_col="fraud_probability") -> float:
    """Compute ROC AUC by comparing every fraudulent row with every legitimate row."""
    fraud_scores, legit_scores = (
        [row[score_col] for row in rows if row["class_label"] == label]
        for label in (1, 0)
    )
    u_statistic = sum(
        (fraud > legit) + (fraud == legit) / 2
        for fraud in fraud_scores
        for legit in legit_scores
    )
    return u_statistic / (len(fraud_scores) * len(legit_scores))


def make_csv_lines(spark, files: dict[int, list[str]]):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return small_table(spark, LINES_SCHEMA, rows)


def messages(spark, rows, first_offset: int = 0):
    """Build a message DataFrame from raw values or dictionaries of message columns."""
    rows = [row if isinstance(row, dict) else {"msg_value": row} for row in rows]
    rows_with_defaults = [
        {"msg_partition": 0, "msg_offset": offset, "msg_time": START, **row}
        for offset, row in enumerate(rows, first_offset)
    ]
    return small_table(spark, MESSAGE_SCHEMA, rows_with_defaults)


def transactions(spark, rows=()):
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    return small_table(spark, TRANSACTION_SCHEMA, rows_with_ids)


def alerts(spark, rows=()):
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    return small_table(spark, ALERT_SCHEMA, rows_with_ids)
