"""Small synthetic versions of all tables, with deliberate edge cases and malformed records.

Values have low cardinality and timestamps fall on a coarse grid, so ties, duplicates and boundary
values are common. The customer, account, device and merchant columns each have a hot key that
covers a third of the rows.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.operators.records import CSV_HEADER
from riskloom.schemas import ALERT_SCHEMA, FEATURES, MESSAGE_SCHEMA, TRANSACTION_SCHEMA

# The first timestamp falls in a daylight saving gap in the test session's time zone.
_START_TIMES = (
    datetime(2025, 3, 9, 2),
    *[datetime(2025, 5, day, 11, 30) for day in (14, 20, 21, 22)],
)
_BAD_NUMBERS = (None, math.nan, math.inf, -math.inf)
_BAD_TIMES = (
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-05-21T24:00:00",
    "2025-05-21T10:00:60",
    "2025-05-21 10:00:00",
    "2025-05-21T10:00:00Z",
    "2025-05-21T10:00:00.1234567",
    "2025-05-21T10:00:00\n",
)
_PROBABILITIES = (
    0.0,
    0.1,
    0.29,
    0.5,
    0.57,
    0.58,
    0.6999,
    0.7,
    0.9,
    1.0,
    -0.1,
    1.5,
    None,
    math.nan,
)
_AMOUNTS = (0.0, 0.125, 2.675, -3.2, 10.0, 1234.5, 1e6, None, math.nan, math.inf)
_STATUSES = (*["APPROVED", "REJECTED"] * 3, "approved", " REJECTED", "é", None)
_EDGE_CASE_FIELDS = (' "1.5" ', '" -2e3"', "+.5", "7.")
_BAD_FIELDS = ("", "NaN", "1e999", "1d", '"1,204.50"', '"1', "0x1")


class _EdgeCaseGenerator(Random):
    def entity(self, prefix: str, cardinality: int) -> str | None:
        if self.random() < 1 / 3:
            return f"{prefix}_hot"
        if self.random() < 0.15:
            return self.choice((None, "", f"{prefix}_1 ", "\uffff", "\U0001f600"))
        return f"{prefix}_{self.randrange(cardinality)}"

    def moment(self) -> datetime:
        step = timedelta(
            minutes=5 * self.randrange(16), microseconds=self.choice((0, 0, 0, 1, -1))
        )
        return self.choice(_START_TIMES) + step

    def payment(self, received_at: datetime) -> dict:
        delay = self.choice((0, 0, 0, 300, 600, 3600, 3600.000001, -3600, 86400))
        sent_at = (received_at - timedelta(seconds=delay)).isoformat()
        return {
            "transaction_id": self.entity("TXN", 6),
            "customer_id": self.entity("CUS", 150),
            "account_id": self.entity("ACC", 40),
            "device_id": self.entity("DEV", 200),
            "merchant_id": self.entity("MER", 10),
            "transaction_type": self.choice(("payment", "Payment", "topup", None)),
            "channel": self.choice(("mobile", "web", None)),
            "event_time": sent_at if self.random() < 0.85 else self.choice(_BAD_TIMES),
        }

    def decision(self, row_id: int) -> dict:
        detected_at = min(self.moment(), _START_TIMES[-1])
        return {
            "id": row_id,
            **self.payment(detected_at),
            "elapsed_s": 1.0,
            "amount": self.choice(_AMOUNTS),
            "class_label": self.choice((*[0] * 12, 1, 1, -1, None)),
            "location_name": self.choice((None, "", " Hu\u1ebf ", "Hue\u0302\u0301")),
            "fraud_probability": self.choice(
                (self.random(), self.choice(_PROBABILITIES))
            ),
            "risk_score": self.choice(
                (None, -5, 0, 19, 20, 28, 40, 60, 70, 80, 89, 90, 100, 150)
            ),
            "status": self.choice(_STATUSES),
            "alert_level": self.choice(("LOW", "MEDIUM", "CRITICAL", "high", None)),
            "reason": self.choice(("LOW_RISK", "HIGH_FRAUD_PROBABILITY", None)),
            "detected_at": detected_at if self.random() < 0.99 else None,
        }

    def features(self) -> list[float | None]:
        values = [self.randrange(-8, 9) / 4 for _ in FEATURES]
        values[5], values[6] = 0.1, self.choice((0.0, -0.0, 1.0))
        if self.random() < 0.15:
            values[self.randrange(30)] = self.choice(_BAD_NUMBERS)
        return values

    def message_value(self, received_at: datetime) -> bytes | None:
        event = self.payment(received_at) | dict(zip(CSV_HEADER, self.features()))
        event["Class"] = self.choice((0, 0, 0, 1, 1, -1, 1.0, "1", None, 2**31))
        if self.random() < 0.15:
            wrong_types = (
                {"V3": "1.5"},
                {"V4": "Infinity"},
                {"V9": [1]},
                {"account_id": 7},
            )
            event |= self.choice(
                (*wrong_types, {"extra": {"Amount": "}"}}, {"location": 'a":"b'})
            )
        payload = json.dumps(event, indent=self.choice((None, None, 1))).encode()
        malformed = (
            payload[:-1],
            payload[:90],
            b"[%s]" % payload,
            payload + b" x",
            payload * 2,
        )
        return (
            payload
            if self.random() < 0.9
            else self.choice((None, b"", b"hello", *malformed))
        )

    def messages(self, count: int) -> list[dict]:
        rows = []
        for offset in self.sample(range(5, 2 * count), count):
            received_at = self.moment()
            row = {"msg_partition": self.randrange(3), "msg_time": received_at}
            row |= {"msg_key": self.choice((b"a", b"", None))}
            row |= {"msg_value": self.message_value(received_at)}
            if rows and self.random() < 0.3:
                row = dict(self.choice(rows[-5:]))
                row["msg_time"] += timedelta(
                    seconds=self.choice((0, 300, 600, 600.000001))
                )
            rows.append(row | {"msg_offset": offset})
        return rows

    def csv_line(self) -> str:
        fields = [str(self.randrange(-3, 4) / 2) for _ in FEATURES]
        if self.random() < 0.5:
            fields[self.randrange(30)] = self.choice(_EDGE_CASE_FIELDS + _BAD_FIELDS)
        line = ",".join(
            [*fields, self.choice(("0", "1", '"0"', " 1 ", "0", "1.0", "2"))]
        )
        return self.choice(
            (*[line] * 12, "", "  ", f"{line},", line[5:], ",".join(CSV_HEADER))
        )

    def csv_lines(self) -> list[dict]:
        header = ",".join(CSV_HEADER)
        quoted_header = ", ".join(f'"{name}"' for name in CSV_HEADER)
        files = (
            (header, 1, 90),
            (quoted_header, 1, 30),
            (header.lower(), 1, 5),
            (header, 2, 5),
        )
        return [
            {"file_id": 10 - file_no, "line_no": line_no, "line_text": text}
            for file_no, (first, start, count) in enumerate((*files, (header, 1, 0)))
            for line_no, text in enumerate(
                [first, *(self.csv_line() for _ in range(count))], start
            )
        ]

    def tree(self, tree_id: int) -> dict:
        return {
            "tree_id": tree_id,
            "model_version": (3, 7)[tree_id % 2],
            "split_feature": [self.randrange(29) for _ in range(31)],
            "split_value": [self.randrange(-4, 5) / 4 for _ in range(31)],
            "leaf_value": [self.randrange(-16, 17) / 16 for _ in range(32)],
        }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    gen = _EdgeCaseGenerator(seed)

    def write_table(
        name: str, rows: list[dict], schema: pa.Schema | None = None
    ) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

    decisions = [gen.decision(row_id) for row_id in gen.sample(range(-50, 10**12), 600)]
    alerts = [*gen.choices(decisions, k=120), *[gen.decision(0) for _ in range(40)]]
    alerts = [
        row | {"id": row_id} for row, row_id in zip(alerts, gen.sample(range(900), 160))
    ]
    write_table("stored_transactions", decisions, to_arrow_schema(TRANSACTION_SCHEMA))
    write_table("fraud_alerts", alerts, to_arrow_schema(ALERT_SCHEMA))
    write_table("txn_messages", gen.messages(600), to_arrow_schema(MESSAGE_SCHEMA))
    write_table("card_csv_lines", gen.csv_lines())

    labels = (*[0] * 8, 1, 1, -1, None)
    history = [
        dict(
            zip(FEATURES, gen.features()), row_id=row_id, class_label=gen.choice(labels)
        )
        for row_id in gen.sample(range(10**6), 300)
    ]
    types = {
        "row_id": "int64",
        **dict.fromkeys(FEATURES, "float64"),
        "class_label": "int32",
    }
    write_table("card_history", history, pa.schema(types))

    scaler = {"feature_mean": [0.25] * 30, "feature_std": [0.0, 2.0, 0.5] * 10}
    thresholds = {7: '{"threshold": 0.5}', 3: '{"Threshold": 0.1}'}
    bundles = [
        {"model_version": v, **scaler, "threshold_json": t}
        for v, t in thresholds.items()
    ]
    write_table("model_bundles", bundles)
    trees = [gen.tree(tree_id) for tree_id in range(12)]
    inferred_schema = pa.Table.from_pylist(trees).schema
    write_table(
        "model_trees",
        trees,
        inferred_schema.set(2, pa.field("split_feature", pa.list_(pa.int32()))),
    )
