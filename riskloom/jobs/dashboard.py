"""Dashboard refresh job: publishes seven reports as a single snapshot."""

from datetime import datetime
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.decisions import APPROVED
from riskloom.operators import kpis
from riskloom.operators.groups import union_all, union_named
from riskloom.operators.live_views import (
    COUNT_CHART,
    LIST_ROWS,
    alert_list,
    amount_chart,
    count_chart,
    latest_rows,
    select_display_columns,
    transaction_list,
)
from riskloom.sources.database import ALERTS_TABLE, TRANSACTIONS_TABLE, Database
from riskloom.sources.outputs import Snapshot
from riskloom.sources.store import DecisionStore, Position
from riskloom.sources.tables import small_table
from riskloom.workspace import run_concurrently

# Maximum number of recent rows the reports need from each table.
_ROW_LIMITS = {TRANSACTIONS_TABLE: COUNT_CHART.fetched_rows, ALERTS_TABLE: LIST_ROWS}

type Reports = dict[str, DataFrame]


def refresh(
    transactions: DataFrame, alerts: DataFrame, output_dir: str, as_of: datetime
) -> Reports:
    """Replace the snapshot in ``output_dir`` and return the reports read back from it, by name.

    A table's file listing is fixed when it is opened, so the reports stay consistent while the
    detector appends. If any report fails, the previous snapshot remains current.
    """
    return _publish_reports(
        kpis.build_kpi_counts(transactions, alerts),
        transactions,
        alerts,
        output_dir,
        as_of,
    )


def refresh_from_database(
    database: Database, output_dir: str, as_of: datetime
) -> Reports:
    """Like :func:`refresh`, but push the counts and latest-row queries down to the database."""
    last_ids = {table: database.last_id(table) for table in _ROW_LIMITS}
    alert_count = {
        "alert_count": database.row_count(ALERTS_TABLE, last_ids[ALERTS_TABLE])
    }
    kpi_counts = union_all(
        database.status_counts(last_ids[TRANSACTIONS_TABLE]),
        small_table(database.spark, "alert_count bigint", [alert_count]),
    )
    latest_dfs = [
        database.newest(table, limit, last_ids[table])
        for table, limit in _ROW_LIMITS.items()
    ]
    return _publish_reports(kpi_counts, *latest_dfs, output_dir, as_of)


def refresh_from_store(
    store: DecisionStore, output_dir: str, as_of: datetime
) -> Reports:
    """Like :func:`refresh`, but incremental: read only the rows written since the last call.

    Running KPI counts and the latest rows are checkpointed in ``output_dir/carried``, so an output
    directory must only be used with one store.
    """
    checkpoint = Snapshot(store.spark, f"{output_dir}/carried")
    tables = {TRANSACTIONS_TABLE: store.transactions, ALERTS_TABLE: store.alerts}
    end_positions = {name: table.position() for name, table in tables.items()}
    start_positions = (
        dict(checkpoint.read("positions").collect()) if checkpoint.version() else {}
    )
    inputs = {
        name: select_display_columns(
            table.read_between(
                Position(*start_positions.get(name, ())), end_positions[name]
            )
        )
        for name, table in tables.items()
    }
    inputs["tally"] = kpis.build_kpi_counts(*inputs.values())
    if start_positions:
        inputs = {
            name: df.union(checkpoint.read(name, df.schema))
            for name, df in inputs.items()
        }

    state = {
        name: latest_rows(inputs[name], limit) for name, limit in _ROW_LIMITS.items()
    }
    state = {"tally": kpis.compact_kpi_counts(inputs["tally"]), **state}
    positions = [
        {"name": name, "position": position} for name, position in end_positions.items()
    ]
    positions = small_table(
        store.spark, "name string, position array<bigint>", positions
    )
    checkpoint.publish({**state, "positions": positions.coalesce(1)})
    saved_state = [checkpoint.read(name, df.schema) for name, df in state.items()]
    return _publish_reports(*saved_state, output_dir, as_of)


def _publish_reports(
    kpi_counts: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    output_dir: str,
    as_of: datetime,
) -> Reports:
    """Write all reports concurrently, caching the shared totals row and latest transactions."""
    spark = kpi_counts.sparkSession
    snapshot = Snapshot(kpi_counts.sparkSession, output_dir)
    latest_transactions = latest_rows(
        select_display_columns(transactions), _ROW_LIMITS[TRANSACTIONS_TABLE]
    ).persist()
    totals = kpis.aggregate_kpi_counts(kpi_counts).persist()
    report_builders = {
        "recent_transactions": partial(transaction_list, latest_transactions, as_of),
        "risk_distribution": partial(kpis.risk_histogram, totals),
        "count_series": partial(count_chart, latest_transactions, as_of),
        "amount_series": partial(amount_chart, latest_transactions, as_of),
        "recent_alerts": partial(alert_list, alerts, as_of),
        "kpi_summary": partial(kpis.kpi_cards, totals),
        "status_ratio": partial(kpis.status_shares, totals),
    }

    def write_report(name: str) -> StructType:
        report = report_builders[name]()
        report.write.parquet(f"{version_dir}/{name}")
        return report.schema

    try:
        with snapshot.next_version() as version_dir:
            schemas = run_concurrently(
                spark, [partial(write_report, name) for name in report_builders]
            )
    finally:
        latest_transactions.unpersist()
        totals.unpersist()
    read_tasks = [
        partial(snapshot.read, *read_args)
        for read_args in zip(report_builders, schemas)
    ]
    return dict(zip(report_builders, run_concurrently(spark, read_tasks)))


def summarize_reports(reports: Reports) -> DataFrame:
    """Unpivot each report's key metrics into one long table; empty if there are no transactions."""
    item_exprs = {
        "kpi_summary": [
            (item_no, f"'{name}'", name)
            for item_no, name in enumerate(kpis.KPI_FIGURES, 1)
        ],
        "status_ratio": [(f"if(status = '{APPROVED}', 1, 2)", "status", "share_pct")],
        "risk_distribution": [("risk_order", "risk_level", "transaction_count")],
        "count_series": [("point_no", "time_bucket", "transaction_count")],
        "amount_series": [("point_no", "time_bucket", "transaction_volume")],
        "recent_transactions": [("row_no", "transaction_id", "risk_score")],
        "recent_alerts": [("row_no", "transaction_id", "risk_score")],
    }
    struct_template = (
        "struct({} AS item_no, string({}) AS item_name, double({}) AS item_value)"
    )
    unpivoted = {
        name: reports[name].selectExpr(
            f"inline(array({', '.join(starmap(struct_template.format, exprs))}))"
        )
        for name, exprs in item_exprs.items()
    }
    has_transactions = reports["kpi_summary"].first().total_transactions > 0
    return union_named(unpivoted, "report").where(F.lit(has_transactions))
