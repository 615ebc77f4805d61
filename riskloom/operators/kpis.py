"""Full-table KPI aggregations for the dashboard. Rows are counted as stored, without cleaning."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    prevent_filter_pushdown,
    explode_structs,
    named_struct,
)
from riskloom.functions.decisions import (
    APPROVED,
    REJECTED,
    RISK_BANDS,
    decision_status,
    has_status,
    risk_band_no,
)
from riskloom.functions.formats import format_count, format_percent
from riskloom.functions.numbers import (
    finite_sum,
    number_or_zero,
    ratio_or_zero,
    sum_or_zero,
)
from riskloom.functions.times import (
    day_of,
    floor_time,
    parse_event_time,
    seconds_between,
)
from riskloom.operators.groups import union_all
from riskloom.operators.quantiles import Distribution

KPI_FIGURES = (
    "total_transactions",
    "approved_count",
    "rejected_count",
    "fraud_alert_count",
    "fraud_rate",
    "avg_risk",
)
ADDITIVE_TOTALS = (
    "transaction_count",
    "rejected_count",
    "total_amount",
    "risk_sum",
    "risk_count",
)

# Each cube task holds up to eight groups in memory per input row.
_CUBE_ROWS_PER_TASK = 100_000


def rejected_count() -> Column:
    """Count the rows whose status is exactly ``REJECTED``."""
    return F.count_if(has_status(REJECTED)).alias("rejected_count")


def additive_aggregates() -> list[Column]:
    """Return the ``ADDITIVE_TOTALS`` aggregates, used to derive KPIs at any grain."""
    return [
        F.count("*").alias("transaction_count"),
        rejected_count(),
        finite_sum("amount").alias("total_amount"),
        sum_or_zero("risk_score").alias("risk_sum"),
        F.count("risk_score").alias("risk_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up ``ADDITIVE_TOTALS`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in ADDITIVE_TOTALS]


def average_risk() -> Column:
    """Compute the mean risk score from a row's ``ADDITIVE_TOTALS``."""
    return ratio_or_zero("risk_sum", "risk_count").alias("avg_risk")


def band_counts(weight_col: str | None = None) -> Column:
    """Aggregate row counts per risk band into an array, ignoring null scores.

    Rows are weighted by ``weight_col`` if given, and otherwise count once.
    """
    band_no = risk_band_no("risk_score")
    weight = F.col(weight_col) if weight_col else 1
    counts = [sum_or_zero(F.when(band_no == i, weight)) for i in range(len(RISK_BANDS))]
    return F.array(*counts).alias("band_counts")


def build_kpi_counts(
    transactions: DataFrame, alerts: DataFrame | None = None
) -> DataFrame:
    """Union transactions and alerts into KPI input rows with ``row_count`` and ``alert_count``.

    A missing status or risk score column is derived from the fraud probability.
    """
    probability = number_or_zero("fraud_probability")
    derived = {"status": decision_status(probability), "risk_score": probability * 100}
    columns = transactions.columns
    kpi_cols = [
        F.col(name) if name in columns else expr.alias(name)
        for name, expr in derived.items()
    ]
    counts = transactions.select(
        *kpi_cols, F.expr("1L AS row_count"), F.expr("0L AS alert_count")
    )
    return (
        counts
        if alerts is None
        else union_all(counts, alerts.selectExpr("1L AS alert_count"))
    )


def compact_kpi_counts(kpi_counts: DataFrame) -> DataFrame:
    """Pre-aggregate :func:`build_kpi_counts` output to one row per status and risk score."""
    sums = [F.sum(name).alias(name) for name in ("row_count", "alert_count")]
    return kpi_counts.groupBy("status", "risk_score").agg(*sums)


def aggregate_kpi_counts(kpi_counts: DataFrame) -> DataFrame:
    """Aggregate counts into one row of totals for the KPIs, status shares and risk histogram.

    This is a single aggregation, so it supports streaming input. ``fraud_rate`` is the percentage
    of transactions rejected and does not use labels.
    """

    def count_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0)")

    total = count_where("true")
    rejected = count_where(f"status = '{REJECTED}'")
    avg_risk = ratio_or_zero(
        F.expr("sum(risk_score * row_count)"), count_where("risk_score IS NOT NULL")
    )
    return kpi_counts.agg(
        total.alias("total_transactions"),
        count_where(f"status = '{APPROVED}'").alias("approved_count"),
        rejected.alias("rejected_count"),
        sum_or_zero("alert_count").alias("fraud_alert_count"),
        (ratio_or_zero(rejected, total) * 100).alias("fraud_rate"),
        avg_risk.alias("avg_risk"),
        band_counts("row_count"),
    )


def compute_kpi_totals(
    transactions: DataFrame, alerts: DataFrame | None = None
) -> DataFrame:
    """Compute the :func:`aggregate_kpi_counts` totals from the transaction and alert tables."""
    return aggregate_kpi_counts(build_kpi_counts(transactions, alerts))


def kpi_cards(totals: DataFrame) -> DataFrame:
    """Select the headline KPIs from :func:`compute_kpi_totals` and format each card's text."""
    return totals.select(
        *KPI_FIGURES,
        format_count("total_transactions").alias("total_text"),
        format_count("approved_count").alias("approved_text"),
        format_count("rejected_count").alias("rejected_text"),
        format_count("fraud_alert_count").alias("alert_text"),
        format_percent("fraud_rate").alias("fraud_rate_text"),
    )


def status_shares(totals: DataFrame) -> DataFrame:
    """Compute each status's share of decided rows and all rows from :func:`compute_kpi_totals`."""
    decided_count = F.col("approved_count") + F.col("rejected_count")
    shares = explode_structs(
        named_struct(
            status=F.lit(status),
            transaction_count=count_col,
            share_pct=ratio_or_zero(count_col, decided_count) * 100,
            rate_pct=ratio_or_zero(count_col, "total_transactions") * 100,
        )
        for status, count_col in {
            APPROVED: "approved_count",
            REJECTED: "rejected_count",
        }.items()
    )
    return totals.select(shares).withColumn(
        "rate_text", format_percent("rate_pct", decimals=1)
    )


def risk_histogram(totals: DataFrame) -> DataFrame:
    """Explode :func:`compute_kpi_totals` output into counts for all six bands, lowest risk first."""
    return totals.select(F.posexplode("band_counts")).select(
        (F.col("pos") + 1).alias("risk_order"),
        F.lit(list(RISK_BANDS))[F.col("pos")].alias("risk_level"),
        F.col("col").alias("transaction_count"),
    )


def with_detected_day(df: DataFrame) -> DataFrame:
    """Add the date of ``detected_at`` as ``detected_day``, dropping rows where it is null."""
    timestamped = df.where(F.col("detected_at").isNotNull())
    return timestamped.withColumn("detected_day", day_of("detected_at"))


def daily_peaks(
    transactions: DataFrame, bucket_size: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Find each day's largest batch and busiest bucket. Batches are keyed by ``detected_at``."""
    batches = (
        transactions.where(F.col("detected_at").isNotNull())
        .groupBy("detected_at")
        .agg(F.count("*").alias("row_count"), finite_sum("amount").alias("volume"))
    )
    buckets = batches.groupBy(
        floor_time("detected_at", bucket_size).alias("bucket")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("batch_count"),
        F.max("row_count").alias("largest_batch"),
    )
    peak = named_struct(
        peak_bucket="bucket", peak_count="row_count", peak_volume="volume"
    )
    daily_stats = buckets.groupBy(day_of("bucket").alias("detected_day")).agg(
        F.sum("row_count").alias("transaction_count"),
        F.sum("batch_count").alias("batch_count"),
        F.max("largest_batch").alias("largest_batch"),
        F.min_by(peak, F.struct(-F.col("row_count"), "bucket")).alias("peak"),
    )
    return daily_stats.select("*", "peak.*").drop("peak")


def daily_latency(transactions: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency from event time to stored decision."""
    latency = prevent_filter_pushdown(
        seconds_between(parse_event_time(), "detected_at")
    )
    latencies = Distribution(
        with_detected_day(transactions).select("detected_day", latency.alias("value")),
        ["detected_day"],
        F.max("value").alias("longest"),
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    daily_stats = latencies.cells.groupBy("detected_day").agg(
        count_where(F.col("cell").isNotNull()).alias("measured_count"),
        count_where(F.col("cell").isNull()).alias("unreadable_count"),
        count_where(F.col("cell") < 0).alias("negative_count"),
        F.max("longest").alias("longest"),
    )
    return (
        daily_stats.join(
            latencies.percentiles(p50_s=50, p95_s=95, p99_s=99), "detected_day", "left"
        )
        .withColumn("max_s", F.col("longest"))
        .drop("longest")
    )


def segment_cube(transactions: DataFrame) -> DataFrame:
    """Compute a KPI cube over day, type and channel. ``rolled_up`` is the SQL grouping id.

    ``cube`` with a distinct count would shuffle each customer once per grouping set.
    Repartitioning by customer first lets all eight sets be deduplicated locally. Pre-aggregation
    leaves at most one row per customer and segment, regardless of transaction count.

    For large tables, the partition count is derived from the row count. Spark would size
    partitions by shuffle bytes, which do not reflect the 8x expansion after the shuffle.
    """
    num_partitions = math.ceil(transactions.count() / _CUBE_ROWS_PER_TASK)
    is_large = (
        num_partitions > transactions.sparkSession.sparkContext.defaultParallelism
    )
    repartition_args = (num_partitions, "customer_id") if is_large else ("customer_id",)
    dimension_bits = {"detected_day": 4, "transaction_type": 2, "channel": 1}
    segments = (
        transactions.withColumn("detected_day", day_of("detected_at"))
        .groupBy("customer_id", *dimension_bits)
        .agg(*additive_aggregates())
        .repartition(*repartition_args)
    )
    grouping_sets = segments.withColumn(
        "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    return (
        grouping_sets.withColumns(masked_dimensions)
        .groupBy("customer_id", "rolled_up", *dimension_bits)
        .agg(*rollup_aggregates())
        .groupBy("rolled_up", *dimension_bits)
        .agg(*rollup_aggregates(), F.count("customer_id").alias("customer_count"))
        .select(
            "rolled_up",
            *dimension_bits,
            "transaction_count",
            "rejected_count",
            (F.col("rejected_count") / F.col("transaction_count") * 100).alias(
                "fraud_rate"
            ),
            "customer_count",
            "total_amount",
            average_risk(),
        )
    )
