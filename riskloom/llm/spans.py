"""Labelled text spans, represented as half-open ranges of code point offsets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName

Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def redact(text: str | None, spans: Iterable[Span]) -> str | None:
    """Replace each span in ``text`` with ``[KIND]``, merging overlaps. Spans must be sorted."""
    if text is None:
        return None
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")
