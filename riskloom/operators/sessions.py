"""Sessionize activity per key using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_to
from riskloom.functions.times import epoch_micros, to_micros


def with_sessions(
    df: DataFrame,
    key_col: str,
    gap: timedelta,
    start_col: str,
    end_col: str | None = None,
) -> DataFrame:
    """Add ``session_no`` (1-based per key), ``session_start`` and ``session_end``.

    Each row is a point in time, or an interval if ``end_col`` is given. A new session begins when
    a row starts more than ``gap`` after all preceding rows have ended. Rows with a null key or
    start time are dropped.

    Rows that start in the same ``gap``-sized time bucket always share a session, so only the
    buckets are sorted. This bounds each key's window partition by the time span of the data
    rather than by its row count.
    """
    df = df.dropna(subset=[key_col, start_col]).withColumn(
        "_stretch", floor_to(epoch_micros(start_col), to_micros(gap))
    )
    buckets = df.groupBy(key_col, "_stretch").agg(
        F.min(start_col).alias("_first"), F.max(end_col or start_col).alias("_last")
    )
    key_window = Window.partitionBy(key_col).orderBy("_stretch")
    last_activity = F.max("_last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = epoch_micros("_first") - epoch_micros(last_activity) <= to_micros(
        gap
    )
    session_window = Window.partitionBy(key_col, "session_no")
    sessions = (
        buckets.withColumn("_opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(key_window).cast("int"))
        .select(
            key_col,
            "_stretch",
            "session_no",
            F.min("_first").over(session_window).alias("session_start"),
            F.max("_last").over(session_window).alias("session_end"),
        )
    )
    return df.join(sessions, [key_col, "_stretch"]).drop("_stretch")
