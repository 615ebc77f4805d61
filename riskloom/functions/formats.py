"""Number and string formatting for the dashboard.

``format_number`` applies half-even rounding to the exact value of a double, so 2.675,
whose floating-point representation is slightly lower, is formatted as 2.67.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column


def _format_with_commas(value: Column, decimals: int) -> Column:
    return (
        F.when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise(F.format_number(value, decimals))
    )


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def format_currency(amount: ColumnOrName) -> Column:
    """Format an amount in dollars, e.g. ``$1,234.50``, or ``$-3.20`` for a refund."""
    return F.concat(F.lit("$"), _format_with_commas(to_column(amount), 2))


def format_percent(percent: ColumnOrName, decimals: int = 2) -> Column:
    """Format a value already on a 0-100 scale as a percentage, e.g. ``1.75%``."""
    formatted = F.replace(
        _format_with_commas(to_column(percent), decimals), F.lit(","), F.lit("")
    )
    return F.concat(formatted, F.lit("%"))


def upper_case(text: ColumnOrName) -> Column:
    """Convert ``text`` to uppercase using Unicode rules.

    ASCII text uses a fast path because Spark takes seconds per process to build its Unicode tables.
    """
    ascii_upper = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.octet_length(text) == F.length(text), ascii_upper).otherwise(
        F.upper(text)
    )
