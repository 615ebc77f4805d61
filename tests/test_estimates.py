"""Tests that each sketch estimate is within its documented error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from riskloom.operators import sketches
from riskloom.operators.evaluation import filter_labelled_predictions
from riskloom.operators.features import filter_training_rows
from riskloom.plans.features.queries import approx_feature_bins
from riskloom.schemas import FEATURES


@pytest.fixture(scope="module", params=["large", "awkward"])
def transactions(request, spark, awkward):
    """The large dataset exceeds every sketch's capacity and has probabilities skewed towards 0."""
    if request.param == "awkward":
        return awkward.transactions()
    return spark.range(150_000).selectExpr(
        "TIMESTAMP_NTZ '2025-05-01' + make_dt_interval(array(0, 1, 6, 7, 20)[int(id % 5)])"
        " AS detected_at",
        "concat('CUS_', if(id % 3 = 0, 0, id)) AS customer_id",
        "concat('DEV_', if(id < 750, -1, if(id < 1349, -2, id))) AS device_id",
        "concat('MER_', int(log2(id + 1))) AS merchant_id",
        "exp(hash(id) / 4e8) AS amount",
        "if(id % 7 = 0, NULL, 'payment') AS transaction_type",
        "int(id % 41 = 0) AS class_label",
        "exp(hash(id, 1) / 2e8 + if(id % 41 = 0, -40, -45)) AS fraud_probability",
    )


def test_active_entities(transactions):
    rows = transactions.where("detected_at IS NOT NULL").toArrow().to_pylist()
    by_day = defaultdict(list)
    for row in rows:
        by_day[row["detected_at"].date()].append(row)

    result = sketches.estimate_active_entities(transactions).collect()
    assert {row[0]: row[1] for row in result} == {
        day: len(txns) for day, txns in by_day.items()
    }
    for row in result:
        for entity in ("customer", "device"):
            for window_days in (1, 7):
                days = [
                    row.detected_day - timedelta(days=lag) for lag in range(window_days)
                ]
                ids = {txn[f"{entity}_id"] for day in days for txn in by_day[day]} - {
                    None
                }
                assert row[f"{entity}s_{window_days}d"] == pytest.approx(
                    len(ids), rel=0.05, abs=2
                )

    doubled_df = sketches.estimate_active_entities(
        transactions.union(transactions).repartition(3)
    )
    assert {(row[0], *row[2:]) for row in doubled_df.collect()} == {
        (r[0], *r[2:]) for r in result
    }


def positions(sorted_values, value):
    """Return the first and last 1-based rank of ``value``, which must be in ``sorted_values``."""
    first = sorted_values.searchsorted(value) + 1
    last = sorted_values.searchsorted(value, "right")
    assert first <= last
    return first, last


def test_amount_quantiles(transactions):
    pdf = transactions.select("merchant_id", "amount").toArrow().to_pandas()
    amounts_by_merchant = pdf[np.isfinite(pdf.amount)].groupby("merchant_id").amount
    result = sketches.merchant_amount_quantiles(transactions).collect()
    assert len(result) == amounts_by_merchant.ngroups
    for row in result:
        amounts = np.sort(amounts_by_merchant.get_group(row.merchant_id))
        assert (row.amount_count, row.max_amount) == (len(amounts), amounts[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = positions(amounts, value)
            tolerance = 0.005 * len(amounts) + 1
            assert first - tolerance <= quantile * len(amounts) <= last + tolerance


def test_heavy_hitters(transactions):
    table = transactions.toArrow()
    counts = Counter(
        (entity, entity_id)
        for entity in ("merchant", "customer", "device")
        for entity_id in table[f"{entity}_id"].drop_null().to_pylist()
    )
    estimates = {
        row[:2]: row.count_estimate
        for row in sketches.find_heavy_hitters(transactions).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(table)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * len(table)
        assert abs(estimate - counts[key]) <= 0.001 * len(table)


def test_empty_input_returns_no_estimates(awkward):
    empty_df = awkward.transactions().where("channel = 'none such'")
    assert sketches.find_heavy_hitters(empty_df).collect() == []
    assert sketches.estimate_active_entities(empty_df).collect() == []


@pytest.mark.parametrize("source", ["tables", "awkward"])
def test_feature_bins(spark, request, source):
    tables = request.getfixturevalue(source)
    history = filter_training_rows(tables.history()).toArrow().to_pandas()
    result = (
        approx_feature_bins(spark, tables.folder)
        .toArrow()
        .to_pandas()
        .sort_values("bin_no")
    )
    for name in FEATURES:
        bins, sorted_values = result[result.feature_name == name], np.sort(
            history[name]
        )
        bin_indices = bins.upper_edge.searchsorted(history[name])
        assert list(bins.bin_no) == list(range(1, len(bins) + 1)) and len(bins) <= 256
        assert list(bins.row_count) == list(np.bincount(bin_indices))
        assert list(bins.fraud_count) == list(
            np.bincount(bin_indices, history.class_label)
        )

        ranks = np.array([positions(sorted_values, edge) for edge in bins.upper_edge])
        tolerance = 0.001 * len(sorted_values) + 1
        for target in np.arange(1, 256) * len(sorted_values) / 256:
            assert (
                (ranks[:, 0] - tolerance <= target)
                & (target <= ranks[:, 1] + tolerance)
            ).any()
