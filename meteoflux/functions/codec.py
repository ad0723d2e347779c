"""JSON message values: decoding to readings and encoding readings back.

A value is UTF-8 JSON ``{"timestamp": ..., "station_id": ..., "temperature": ...}``.
Decoding is ``from_json`` against a fixed schema in permissive mode, so bad
input becomes null fields instead of failing the job.

Each record is parsed once. Values in the producer's canonical layout
(``{"timestamp": "yyyy-MM-dd HH:mm:ss", "station_id": <int>, "temperature":
<number>}``, the vast majority) are recognised by one anchored regular
expression and split with fixed-position substrings; every other value goes
through ``from_json``. The parsed struct is unpacked with
``inline(array(struct))``: selecting its fields directly would let the
optimizer rewrite every field access into its own pruned ``from_json``, parsing
each record once per field. The timestamp is read as text (a JSON number
arrives as its digits); only when that text starts with a digit is the value
parsed a second time, as a number, to tell epoch seconds from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.functions.calendar import utc_timestamp_text

_PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("temperature", T.FloatType()),
    ]
)
_NUMERIC_TIMESTAMP = T.StructType([T.StructField("timestamp", T.DoubleType())])
_TEMPERATURE_TEXT = T.StructType([T.StructField("temperature", T.StringType())])
_STRICT = {"allowSingleQuotes": "false"}

# The canonical message layout: exact spacing, no escapes, an int that fits 32 bits
# (no leading zeros, as JSON requires) and a plain JSON number or NaN.
_CANONICAL = (
    r'^\{"timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]", '
    r'"station_id": (0|-?[1-9][0-9]{0,8}), '
    r'"temperature": (-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN)\}\z'
)
# '{"timestamp": "' is 15 characters; the time text is 19; '", "station_id": ' is 17.
_TS_START, _TS_LEN, _ID_START = 16, 19, 16 + 19 + 17

# 'yyyy-MM-dd HH:mm:ss', 'T' allowed before the time, optional fraction of a second.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,6})?\z"
# A timestamp holds microseconds in 64 bits.
_MAX_EPOCH_SECONDS = (2**63 - 1) / 1_000_000


def _utc_from_layout(text: Column) -> Column:
    """UTC instant of text already known to be 'yyyy-MM-dd HH:mm:ss[.ffffff]' (or with 'T').

    Fields are taken by position and built in UTC; impossible dates give null.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.substring(text, 18, 9).cast("decimal(16,6)")
    return F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC"))


def parse_utc_timestamp_text(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (or with 'T', optional fraction) as a UTC instant; other text gives null."""
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), _utc_from_layout(text))


def _epoch_seconds(seconds: Column) -> Column:
    return F.when(F.abs(seconds) < _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))


def one_json_object(text: Column) -> Column:
    """``text`` if it is one complete JSON object, else null.

    As the first of two array elements, the text must end where its value does.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT)
    return F.when(text.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "0"), text)


def decode_frame(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns plus ``station_id, timestamp, temperature`` decoded from ``value``.

    Every input row gives one output row; a null or undecodable value gives
    null fields. A JSON string timestamp is read as UTC text, a JSON number as
    epoch seconds; any other form, and numbers or text of the wrong JSON type
    for station_id and temperature, give null.
    """
    text = F.col(value).cast("string")
    fast = F.struct(
        F.lit(True).alias("_canonical"),
        F.substring(text, _TS_START, _TS_LEN).alias("timestamp"),
        F.substring_index(F.substring(text, _ID_START, 16), ",", 1).cast("int").alias("station_id"),
        # Through double, as the JSON reader narrows a number to float.
        F.substring_index(F.substring_index(text, ": ", -1), "}", 1).cast("double").cast("float").alias("temperature"),
    )
    slow = F.from_json(one_json_object(text), _PAYLOAD, _STRICT)
    slow = F.struct(
        F.lit(False).alias("_canonical"), slow["timestamp"].alias("timestamp"),
        slow["station_id"].alias("station_id"), slow["temperature"].alias("temperature"),
    )
    payload = F.when(text.rlike(_CANONICAL), fast).otherwise(slow)
    parsed = df.select(*keep, text.alias("_text"), F.inline(F.array(payload)))
    ts_text = F.col("timestamp")
    seconds = F.from_json(F.col("_text"), _NUMERIC_TIMESTAMP)["timestamp"]
    # Read as text, a bare NaN keeps quotes of its own while a string loses them.
    as_text = F.from_json(F.col("_text"), _TEMPERATURE_TEXT)["temperature"]
    temperature = F.col("temperature")
    unusual = ~F.col("_canonical") & (F.isnan(temperature) | (F.abs(temperature) == float("inf")))
    temperature = F.when(~F.coalesce(unusual, F.lit(False)) | ~as_text.rlike("^[+-]?[A-Za-z]"), temperature)
    ts = (
        F.when(F.col("_canonical"), _utc_from_layout(ts_text))
        .when(ts_text.rlike(TIMESTAMP_TEXT_PATTERN), _utc_from_layout(ts_text))
        .when(ts_text.rlike(r"^-?[0-9]"), _epoch_seconds(seconds))
    )
    return parsed.select(*keep, "station_id", ts.alias("timestamp"), temperature.alias("temperature"))


def _json_number(value: Column) -> Column:
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("null")).when(F.isnan(value), F.lit("NaN")).otherwise(text)


def encode_reading(ts: Column, station_id: Column, temperature: Column) -> Column:
    """A reading as JSON text that ``decode_frame`` turns back into the same values.

    The text is assembled with string functions: ``to_json`` would quote NaN,
    which decodes as a string rather than a number.
    """
    ts_json = F.when(ts.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), utc_timestamp_text(ts), F.lit('"'))
    )
    sid_json = F.when(station_id.isNull(), F.lit("null")).otherwise(station_id.cast("string"))
    return F.concat(
        F.lit('{"timestamp": '),
        ts_json,
        F.lit(', "station_id": '),
        sid_json,
        F.lit(', "temperature": '),
        _json_number(temperature),
        F.lit("}"),
    )
