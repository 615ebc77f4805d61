"""Parse and validate labelled CSV lines into typed records.

Spark's CSV reader would accept ``NaN``, ``1d`` or a label of 7, and cannot reject one file for
an invalid header while loading the others. Validating each line with a regex handles both cases.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import prevent_filter_pushdown
from riskloom.operators.groups import materialize_distinct_keys, union_all
from riskloom.schemas import FEATURES, LABEL, WIRE_NAMES

CSV_HEADER = tuple(WIRE_NAMES[name] for name in (*FEATURES, LABEL))


def _field(value: str) -> str:
    """Build a regex matching ``value`` with optional double quotes and surrounding spaces."""
    return f' *+(?:{value}|" *+{value} *+") *+'


_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
# Spark's text reader drops a byte-order mark at the start of a file. Ignoring it at the start of
# any line gives the same records whether lines come from a table, a file or a landed file's parts.
_LINE_START = r"\A\uFEFF*+"
_HEADER_LINE = rf"{_LINE_START}{','.join(map(_field, CSV_HEADER))}\z"
_RECORD_LINE = (
    rf"{_LINE_START}(?:{_field(_DECIMAL)},){{{len(FEATURES)}}}{_field('[01]')}\z"
)


def _parse_numbers() -> Column:
    """Parse ``line_text`` into 31 doubles, or null if it does not match the record pattern."""
    line = F.col("line_text")
    fields = F.split(
        F.replace(F.ltrim(line, F.lit("\ufeff")), F.lit('"'), F.lit("")), ","
    )
    return F.when(line.rlike(_RECORD_LINE), fields.cast("array<double>"))


def _is_valid_record(array_col: str) -> Column:
    """Check that the line parsed to finite values. Well-formed numbers like 1e999 can overflow."""
    is_finite = (F.array_min(array_col) > -math.inf) & (
        F.array_max(array_col) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


class Delivery:
    """A batch of CSV files, split into header lines and data lines keyed by ``file_id``.

    A file yields no records if its header is missing or has the wrong columns or column order.
    """

    def __init__(self, headers: DataFrame, data_lines: DataFrame):
        is_valid_header = F.col("line_text").rlike(_HEADER_LINE)
        self._bodies = data_lines
        self._wrong_headers = headers.where(~is_valid_header)
        self._good_files = materialize_distinct_keys(
            headers.where(is_valid_header), "file_id"
        )

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Delivery":
        """Create a delivery from a table of ``file_id``, 1-based ``line_no`` and ``line_text``."""
        return cls(lines.where("line_no = 1"), lines.where("line_no > 1"))

    def records(self) -> DataFrame:
        """Parse valid data lines, replacing ``line_text`` with the 30 features and the label."""
        passthrough_cols = [
            name for name in self._bodies.columns if name != "line_text"
        ]
        return (
            self._bodies.join(self._good_files, "file_id", "left_semi")
            .select(
                *passthrough_cols,
                prevent_filter_pushdown(_parse_numbers()).alias("_numbers"),
            )
            .where(_is_valid_record("_numbers"))
            .selectExpr(
                *passthrough_cols,
                *[f"_numbers[{i}] AS {name}" for i, name in enumerate(FEATURES)],
                f"int(_numbers[{len(FEATURES)}]) AS {LABEL}",
            )
        )

    def refused_lines(self) -> DataFrame:
        """Return rejected non-blank lines, with the rejection reason in ``cause``.

        ``BAD_FILE`` applies to every line of a file without a valid header, including the first.
        ``BAD_LINE`` marks an invalid data line in a file with a valid header.
        """
        lines = self._with_outcome(union_all(self._bodies, self._wrong_headers))
        rejected = lines.where(F.col("outcome").isin("BAD_FILE", "BAD_LINE"))
        return rejected.withColumnRenamed("outcome", "cause")

    def report(self) -> DataFrame:
        """Report header validity and counts of valid, rejected and blank data lines per file."""
        lines = union_all(
            self._with_outcome(self._bodies),
            self._wrong_headers,
            self._good_files.withColumn("outcome", F.lit("HEADER")),
        )

        def count_outcomes(*outcomes: str) -> Column:
            return F.count_if(F.col("outcome").isin(*outcomes))

        return lines.groupBy("file_id").agg(
            (count_outcomes("HEADER") > 0).alias("has_right_header"),
            count_outcomes("RECORD").alias("record_count"),
            count_outcomes("BAD_FILE", "BAD_LINE").alias("refused_count"),
            count_outcomes("BLANK").alias("blank_count"),
        )

    def _with_outcome(self, lines: DataFrame) -> DataFrame:
        outcome = (
            F.when(~F.col("line_text").rlike(r"[^\s\uFEFF]"), "BLANK")
            .when(F.col("_good").isNull(), "BAD_FILE")
            .when(_is_valid_record("_numbers"), "RECORD")
            .otherwise("BAD_LINE")
        )
        return (
            lines.join(
                self._good_files.withColumn("_good", F.lit(True)), "file_id", "left"
            )
            .select("*", prevent_filter_pushdown(_parse_numbers()).alias("_numbers"))
            .select(*lines.columns, outcome.alias("outcome"))
        )


def csv_records(lines: DataFrame) -> DataFrame:
    """Parse valid records from a table of ``file_id``, ``line_no`` and ``line_text``."""
    return Delivery.of_lines(lines).records()
