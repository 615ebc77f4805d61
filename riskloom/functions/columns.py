"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array of doubles, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*[to_column(col).alias(name) for name, col in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Expand each input row into one output row per struct. For use in a ``select``."""
    return F.inline(F.array(*structs))


def prevent_filter_pushdown(col: Column) -> Column:
    """Block filter pushdown through ``col`` without changing its value. For use in a ``select``.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which re-evaluates expensive parsing or model calls. Wrapping the expression in a
    generator prevents this.
    """
    return F.explode(F.array(col))
