"""Test trailing aggregates against a pure Python reference and check their partitioning. All data is synthetic."""

import math
import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.functions.times import to_micros
from riskloom.operators.trailing import TrailingAggregate, with_trailing_totals
from riskloom.sources.tables import small_table
from tests.compare import assert_same_rows, get_physical_plan

MINUTE = to_micros(timedelta(minutes=1))
SCHEMA = "id bigint, buyer string, shop string, time bigint, items int, price double"
TOTALS = {
    "buyer": {
        "visits": TrailingAggregate("sum", "items", timedelta(hours=1)),
        "dearest": TrailingAggregate("max", "price", timedelta(hours=24)),
    },
    "shop": {
        "takings": TrailingAggregate("sum", "price", timedelta(minutes=90)),
        "sold": TrailingAggregate("sum", "items", timedelta(minutes=5)),
    },
}


def make_purchases(tied_fraction):
    """Generate rows with hot, regular and null keys, timed on and near bucket boundaries around the epoch."""
    rng = Random(5)
    rows = []
    for idx in range(900):
        minutes = 5 * rng.choice([rng.randrange(-400, 400), rng.randrange(-15, 15)])
        epoch_micros = minutes * MINUTE + rng.choice([-1, 0, 0, 1, 2 * MINUTE])
        row = {
            "id": idx % 800,
            "buyer": rng.choice(["hot", None, *[f"b{rng.randrange(30)}"] * 3]),
            "shop": rng.choice(["hot", None, *[f"s{rng.randrange(30)}"] * 3]),
            "time": None if idx % 50 == 0 else epoch_micros,
            "items": rng.choice([None, -1, 1, 2]),
            "price": rng.choice([None, rng.uniform(-50, 50), rng.uniform(-50, 0)]),
        }
        if idx % 300 == 1:
            row["price"] = math.inf
        if rng.random() < tied_fraction:
            row |= {"buyer": "hot", "shop": "hot", "time": 0}
        rows.append(row)
    return rows + rows[:40]


def reference_trailing_total(rows, row, key, aggregate):
    if row[key] is None or row["time"] is None:
        return None
    values = [
        other[aggregate.value]
        for other in rows
        if other[key] == row[key]
        and None not in (other["time"], other[aggregate.value])
        and 0 < row["time"] - other["time"] <= to_micros(aggregate.span)
    ]
    return sum(values) if aggregate.kind == "sum" else max(values, default=None)


@pytest.mark.parametrize(
    "rows",
    [make_purchases(0), make_purchases(0.3), []],
    ids=["hot keys", "tied rows", "no rows"],
)
def test_totals_match_reference_for_edge_cases_and_duplicates(spark, rows):
    result_df = with_trailing_totals(small_table(spark, SCHEMA, rows), "time", TOTALS)
    expected = [
        row
        | {
            name: reference_trailing_total(rows, row, key, aggregate)
            for key, aggregates in TOTALS.items()
            for name, aggregate in aggregates.items()
        }
        for row in rows
    ]
    assert_same_rows(result_df, small_table(spark, result_df.schema, expected))


def make_bulk_purchases(spark, key_expr, time_expr):
    return spark.range(100_000, numPartitions=8).selectExpr(
        "id",
        f"{key_expr} AS buyer",
        f"{key_expr} AS shop",
        f"{time_expr} AS time",
        "1 AS items",
        "1d AS price",
    )


def test_plan_has_one_shuffle_per_key_and_no_joins(spark):
    purchases_df = make_bulk_purchases(spark, "id % 5000", f"id * {MINUTE}")
    plan = get_physical_plan(with_trailing_totals(purchases_df, "time", TOTALS))
    assert "Join" not in plan
    assert plan.count("Range (") == 1
    assert re.findall(r"hashpartitioning\((\w+).*REPARTITION", plan) == [
        "shop",
        "buyer",
    ]


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot):
    purchases_df = make_bulk_purchases(
        spark, f"if(id % 4 = 0, string(id), {hot})", "id * 1000000"
    )
    result_df = with_trailing_totals(purchases_df, "time", TOTALS)
    partition_sizes = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 35_000


def test_hot_key_with_tied_timestamps_triggers_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    purchases_df = make_bulk_purchases(
        spark, "if(id % 100 = 0, string(id), 'hot')", "if(id % 100 = 0, id, 0)"
    )
    result_df = with_trailing_totals(purchases_df, "time", {"buyer": TOTALS["buyer"]})
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
