"""Numeric expressions that safely handle null, NaN and infinite values.

Spark orders NaN above infinity, so ``abs(x) < inf`` excludes both.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that all the given columns are finite."""
    return F.expr(" AND ".join(f"abs({name}) < double('inf')" for name in col_names))


def all_present(col_names: Iterable[str]) -> Column:
    """Check that none of the given columns is null or NaN.

    ``dropna`` is equivalent but uses a single predicate over all columns, from which Catalyst may
    infer a constraint for every subset of them.
    """
    return F.expr(" AND ".join(f"abs({name}) <= double('inf')" for name in col_names))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), to_column(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 for an empty or all-null group."""
    return F.coalesce(F.sum(value), F.lit(0))


def finite_sum(value: ColumnOrName) -> Column:
    """Sum the finite values, returning 0 if the group has none."""
    return sum_or_zero(finite_or_null(value))


def number_or_zero(value: ColumnOrName) -> Column:
    """Cast to double, replacing null, NaN and unparseable strings with 0."""
    return F.coalesce(
        F.nanvl(to_column(value).try_cast("double"), F.lit(0.0)), F.lit(0.0)
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two row counts as decimals to avoid 64-bit integer overflow."""
    return to_column(left).cast("decimal(18,0)") * to_column(right).cast(
        "decimal(18,0)"
    )


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer value down to a multiple of ``step``."""
    return to_column(value) - F.pmod(value, F.lit(step))


def ceil_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the ceiling of ``value / divisor`` for a non-negative integer value."""
    return F.call_function("div", to_column(value) + (divisor - 1), F.lit(divisor))
