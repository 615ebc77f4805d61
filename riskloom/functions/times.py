"""Date and time helpers for ``timestamp_ntz`` values interpreted as UTC.

All functions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import ColumnOrName, to_column
from riskloom.functions.numbers import floor_to

EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def time_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def _micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.call_function(
        "div", to_column(end) - to_column(start), F.expr(_MICROSECOND)
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _micros_between(time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return time_literal(EPOCH) + F.expr(_MICROSECOND) * to_column(micros)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(timestamp))


def floor_time(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    return from_epoch_micros(floor_to(epoch_micros(timestamp), to_micros(bucket_width)))


def day_of(timestamp: ColumnOrName) -> Column:
    """Extract the date from ``timestamp``."""
    return to_column(timestamp).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return _micros_between(start, end) / 1e6


def parse_event_time(col: ColumnOrName = "event_time") -> Column:
    """Parse a producer's ISO timestamp (no offset, up to six fractional digits); null if invalid."""
    col = to_column(col)
    return F.when(col.rlike(_ISO_TIME), col.try_cast("timestamp_ntz"))


def format_event_time(timestamp: ColumnOrName) -> Column:
    """Format as ISO 8601 with no offset and six fractional digits, omitted if all zero."""
    iso_string = F.replace(to_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.rpad(iso_string, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    return F.when(iso_string.contains("."), padded).otherwise(iso_string)


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return F.substring(to_column(timestamp).cast("string"), 12, 8)
