"""JSON serialization and deserialization of transaction events."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import prevent_filter_pushdown
from riskloom.functions.times import parse_event_time
from riskloom.operators.features import filter_complete_rows
from riskloom.schemas import EVENT_FIELDS, EVENT_TEXTS, FEATURES, LABEL, WIRE_NAMES

_TYPES = {
    **dict.fromkeys(EVENT_TEXTS, "string"),
    **dict.fromkeys(FEATURES, "double"),
    LABEL: "int",
}
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Infinity literals that Spark accepts but no producer emits: INF, +INF, -INF and +Infinity.
_NONSTANDARD_INFINITY = r"INF|\+I"


def encode_events(events: DataFrame) -> DataFrame:
    """Replace event fields with UTF-8 ``msg_key`` (transaction id) and ``msg_value`` (JSON)."""
    fields = [name for name in events.columns if name in WIRE_NAMES]
    payload = F.expr(
        f"struct({', '.join(f'{name} AS {WIRE_NAMES[name]}' for name in fields)})"
    )
    return events.withColumns(
        {
            "msg_key": F.col("transaction_id").cast("binary"),
            "msg_value": F.to_json(payload).cast("binary"),
        }
    ).drop(*fields)


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse ``fields`` from ``msg_value`` and add a ``well_formed`` flag, keeping every row.

    All fields are null unless the payload is a single well-formed JSON object. Missing fields and
    type mismatches are also null. For duplicate keys, the last value is used.

    ``from_json`` is more permissive: it ignores trailing text, accepts a quoted "Infinity" as a
    number, and returns partial results on error. The few messages that may be affected are
    reparsed strictly.
    """
    schema = "".join(f"{WIRE_NAMES[name]} {_TYPES[name]}, " for name in fields)
    payload = F.col("msg_value").cast("string")
    lenient_parse = F.from_json(payload, f"{schema}_corrupt string", _JSON_OPTIONS)
    event = F.when(_is_unambiguous_parse(payload, fields), F.col("_lenient")).otherwise(
        _validate_fields(fields)
    )
    return (
        messages.withColumn("_lenient", lenient_parse)
        .select(*messages.columns, event.alias("_event"))
        # Use a generator so Catalyst does not reparse the JSON for each filter on a field.
        .select(
            *messages.columns, F.inline(F.array("_event")).alias(*fields, "_corrupt")
        )
        .withColumn("well_formed", F.col("_corrupt").isNull())
        .drop("_corrupt")
    )


def _is_unambiguous_parse(payload: Column, fields: Sequence[str]) -> Column:
    """Check that the lenient parse is reliable: a flat object, no errors and finite numbers.

    A nonstandard infinity literal invalidates the message even if its field was not requested.
    """
    before_last_byte = F.expr("string(substring(msg_value, 1, length(msg_value) - 1))")
    double_fields = [WIRE_NAMES[name] for name in fields if _TYPES[name] == "double"]
    abs_values_sql = "".join(f", abs(_lenient.{name})" for name in double_fields)
    return (
        F.col("_lenient._corrupt").isNull()
        & payload.endswith("}")
        & ~before_last_byte.contains("}")
        & ~(payload.contains("INF") | payload.contains("+I"))
        & F.is_valid_utf8(payload)
        & (F.expr(f"greatest(0d, 0d{abs_values_sql})") < math.inf)
    )


def _validate_fields(fields: Sequence[str]) -> Column:
    """Validate the lenient result with a strict second parse, setting invalid fields to null.

    The message and a sentinel are parsed as a two-element array. The sentinel holds the message's
    hash, so trailing text cannot spoof it. Numeric fields are parsed as strings, which accept any
    JSON value, so only syntax errors fail. Every string value is prefixed with a space to
    distinguish ``"1.5"`` from ``1.5``.
    """
    token_schema = "".join(
        f"{WIRE_NAMES[n]} string, " for n in fields if _TYPES[n] != "string"
    )
    values_sql = "".join(
        f"{_validated_field_sql(name)} AS {WIRE_NAMES[name]}, " for name in fields
    )
    nulls_sql = "".join(f"NULL AS {WIRE_NAMES[name]}, " for name in fields)
    return F.expr(rf"""
        transform(
            array(from_json(
                concat(
                    '[', regexp_replace(string(msg_value), r':\s*+"', '$0 '),
                    ',{{"_end":"', md5(msg_value), '"}}]'
                ),
                'array<struct<{token_schema}_end string>>',
                map('allowSingleQuotes', 'false')
            )),
            pair -> if(
                get(pair, 0) IS NOT NULL
                    AND get(pair, 1)._end = md5(msg_value)
                    AND is_valid_utf8(string(msg_value))
                    AND regexp_replace(string(msg_value), r'{_JSON_STRING}', '')
                        NOT RLIKE r'{_NONSTANDARD_INFINITY}',
                struct({values_sql}NULL AS _corrupt),
                struct({nulls_sql}'malformed' AS _corrupt)
            )
        )[0]
    """)


def _validated_field_sql(name: str) -> str:
    """Build SQL for a field's value, or null if the strict parse finds the wrong token type."""
    value = f"_lenient.{WIRE_NAMES[name]}"
    token = f"pair[0].{WIRE_NAMES[name]}"
    if _TYPES[name] == "double":
        # An unquoted NaN or Infinity is returned in quotes when parsed as a string.
        return f"""if({token} RLIKE '^"?[-0-9NI]', {value}, NULL)"""
    if _TYPES[name] == "int":
        return f"if({token} RLIKE '^-?[0-9]+$', try_cast({token} AS int), NULL)"
    return value


def decode_complete_events(
    messages: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode the 30 features and ``extra_fields``, keeping only messages that can be scored."""
    fields = [name for name in EVENT_FIELDS if name in FEATURES or name in extra_fields]
    return filter_complete_rows(decode_messages(messages, fields))


def decode_timestamped_events(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode ``fields`` and add ``event_at``, dropping messages without a parseable event time."""
    events = decode_messages(messages, [*fields, "event_time"])
    events = events.select(
        "*", prevent_filter_pushdown(parse_event_time()).alias("event_at")
    )
    return events.where(F.col("event_at").isNotNull())
