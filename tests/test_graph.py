"""Tests for device graph edge cases: long chains, high-degree nodes and trivial graphs."""

from random import Random

import pytest

from riskloom.operators import graph
from riskloom.plans.sql import load_sql
from riskloom.sources.outputs import BatchTable
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows


def chain(customers):
    """Build rows for a path graph in which each customer shares one device with the next."""
    return [
        {"customer_id": customer, "device_id": f"{customers[0]}/{i + offset}"}
        for i, customer in enumerate(customers)
        for offset in (0, 1)
    ]


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain_ids = [f"chained {i:03d}" for i in Random(1).sample(range(150), 150)]
    hub_rows = [
        {"customer_id": f"hub {i:03d}", "device_id": "default"} for i in range(200)
    ]
    fraud_without_device = {"customer_id": "hub 007", "class_label": 1}
    df = samples.transactions(
        spark, [*chain(chain_ids), *hub_rows, fraud_without_device]
    )
    rings_df = graph.find_device_rings(df).drop("customer_id")
    assert_same_rows(
        rings_df, [("chained 000", 150, 151, 0)] * 150 + [("hub 000", 200, 1, 1)] * 200
    )


def test_fraud_distance_ties_resolve_to_lowest_source_id(spark):
    fraud_rows = [
        {"customer_id": name, "class_label": 1} for name in ("z", "y", "unlinked")
    ]
    df = samples.transactions(spark, [*chain("zabcdey"), *fraud_rows])
    expected = [
        ("a", 1, "z"),
        ("b", 2, "z"),
        ("c", 3, "y"),
        ("d", 2, "y"),
        ("e", 1, "y"),
    ]
    expected += [(row["customer_id"], 0, row["customer_id"]) for row in fraud_rows]
    assert_same_rows(graph.compute_fraud_distances(df), expected)


def test_bfs_prunes_edges_each_iteration(spark, monkeypatch):
    write_once, row_counts = BatchTable.write_once, []

    def write_and_count(table, batch_no, df):
        write_once(table, batch_no, df)
        row_counts.append(table.read([batch_no]).count())

    monkeypatch.setattr(BatchTable, "write_once", write_and_count)
    df = samples.transactions(
        spark, [*chain("abcd"), {"customer_id": "a", "class_label": 1}]
    )
    graph.compute_fraud_distances(df)
    assert row_counts == [6, 5, 3, 1, 0]


def test_sharding_hubs_does_not_change_propagated_risk(awkward):
    risk_df = graph.propagate_risk(
        awkward.transactions(), awkward.alerts(), links_per_shard=3
    )
    assert_matches_sql(risk_df, load_sql("risk_propagation"), awkward.folder)
    assert sum(row.risk for row in risk_df.collect()) == pytest.approx(1)


def test_graph_without_shared_devices_fraud_or_alerts(spark):
    isolated_df = samples.transactions(spark, [{"customer_id": "a", "device_id": "a"}])
    assert_same_rows(graph.find_device_rings(isolated_df), [("a", "a", 1, 1, 0)])
    assert graph.compute_fraud_distances(isolated_df).isEmpty()
    risk_df = graph.propagate_risk(isolated_df, samples.alerts(spark), steps=2)
    assert_same_rows(risk_df, [("customer", "a", 1, 0.0), ("device", "a", 1, 0.0)])
