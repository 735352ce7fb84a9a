"""Reading messages to and from JSON."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from roadflow.schemas import WIRE_SCHEMA

#: Parser options for the readings topic. Producers leave raw tabs inside ids,
#: so unescaped control characters are accepted; ``NaN`` is a valid speed.
WIRE_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedControlChars": "true",
    "allowNonNumericNumbers": "true",
}

#: Wire time text: ISO-8601 without a zone and always six fraction digits.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: Alert time text: ISO-8601 with the zone (``Z`` in a UTC session).
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value) -> Column:
    """Message bytes as UTF-8 text."""
    return _col(value).cast("string")


def _mark(value) -> Column:
    """A number that a message cannot hold on purpose: a hash of its text."""
    return F.xxhash64(message_text(value))


def parse_wire(value) -> Column:
    """Parse a message value, followed by a closing mark, as the two elements of an array.

    Bad input never raises. The parser stops after the first complete value, so only a mark
    read right behind the message shows that it ended there; :func:`wire_reading` checks it.
    """
    marked = F.concat(F.lit("["), message_text(value), F.lit(',{"end":'), _mark(value).cast("string"), F.lit("}]"))
    element = T.StructType([*WIRE_SCHEMA.fields, T.StructField("end", T.LongType())])
    return F.from_json(marked, T.ArrayType(element), WIRE_JSON_OPTIONS)


def wire_reading(parsed, value) -> Column:
    """The reading of a message parsed by :func:`parse_wire`; null unless the value is one JSON object.

    A field of the wrong type (a quoted count, a count beyond 32 bits) is null in it and leaves
    the others. Extra fields are ignored.
    """
    parsed = _col(parsed)
    alone = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end"] == _mark(value))
    return F.when(alone, F.get(parsed, F.lit(0)))


def _sent_as_text(value, field: str) -> Column:
    """Whether a message's own ``field``, not one nested in another, is a JSON string."""
    sent = F.from_json(message_text(value), f"{field} variant", WIRE_JSON_OPTIONS)
    return F.schema_of_variant(sent[field]) == "STRING"


def wire_sensor_id(reading, value) -> Column:
    """The ``sensor_id`` of a parsed reading if the message sent a JSON string, else null.

    The parser turns a number, boolean, object or array into its text, so ids that
    look like one are looked up in the message again.
    """
    sensor = _col(reading)["sensor_id"]
    lookalike = sensor.rlike(r'^(-?[0-9]|"?(-?Infinity|NaN)"?$|true$|false$|null$|[\[{])')
    return F.when(~lookalike | _sent_as_text(value, "sensor_id"), sensor)


def wire_speed(reading, value) -> Column:
    """The ``avg_speed`` of a parsed reading if the message sent a JSON number, else null.

    The parser also reads the strings ``"NaN"`` and ``"Infinity"`` as numbers, so NaN
    and infinite speeds are looked up in the message again.
    """
    speed = _col(reading)["avg_speed"]
    finite = F.abs(speed) < float("inf")
    return F.when(finite | ~_sent_as_text(value, "avg_speed"), speed)


def to_json_object(fields: list[Column], time_format: str, numbers: tuple[str, ...] = ()) -> Column:
    """One JSON object of the given fields, in order; null fields are left out.

    ``numbers`` names double fields whose NaN and infinities are written as bare
    ``NaN``/``Infinity`` tokens, as readers of the wire format expect, rather
    than the quoted strings Spark's JSON writer produces.
    """
    return bare_non_finite(F.to_json(F.struct(*fields), {"timestampFormat": time_format, "ignoreNullFields": "true"}),
                           numbers)


def bare_non_finite(json_text, fields) -> Column:
    """Unquote ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` values of the named top-level fields.

    Inside JSON strings quotes are escaped, so the unescaped pattern
    ``"field":"NaN"`` only matches the field itself.
    """
    out = _col(json_text)
    for name in fields:
        out = F.regexp_replace(out, f'"{name}":"(NaN|-?Infinity)"', f'"{name}":$1')
    return out
