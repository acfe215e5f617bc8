"""Parse raw messages into typed rows. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from skywx.functions.times import parse_aviation_time, parse_weather_time
from skywx.functions.values import parse_decimal
from skywx.operators.columns import with_pushdown_barrier
from skywx.schemas import FLIGHT_ENVELOPE, MEASURES, WEATHER_MESSAGE

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_WEATHER_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in WEATHER_MESSAGE.names]
)
_REPORT_FIELDS = StructType([FLIGHT_ENVELOPE["ac"], FLIGHT_ENVELOPE["now"]])
# An empty struct makes the parser skip the aircraft fields while still allowing the aircraft to be counted.
_HEADER_FIELDS = StructType(
    [StructField("ac", ArrayType(StructType())), *FLIGHT_ENVELOPE.fields[1:]]
)


def with_payload(
    messages: DataFrame, schema: StructType, text: Column | None = None
) -> DataFrame:
    """Parse the JSON in ``text`` (default ``value``) into a ``payload`` struct with the given schema.

    The payload is null unless the text is valid UTF-8 containing exactly one complete JSON object.
    A type mismatch nulls only the affected field.

    ``from_json`` alone would return partial results for truncated input and ignore trailing content. The text
    is therefore wrapped in an array, and the parser must reach a sentinel as the second element. The sentinel
    is a hash of the text, so the input cannot spoof it. The parser flags both type mismatches and syntax
    errors as corrupt records; only those rows are parsed again to distinguish the two.
    """
    text = (F.col("value") if text is None else text).cast("string")
    sentinel = F.xxhash64(text)
    parts = (
        F.lit('{"_items":['),
        text,
        F.lit(',{"_end":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    wrapped = messages.withColumn("_text", F.concat(*parts))
    wrapped = wrapped.withColumn(
        "_text", F.when(F.is_valid_utf8("_text"), F.col("_text"))
    )
    items_type = ArrayType(StructType([*schema, StructField("_end", LongType())]))
    parsed = F.from_json(
        "_text",
        StructType().add("_items", items_type).add("fault", StringType()),
        _STRICT_JSON_OPTIONS,
    )

    is_well_formed = (
        F.col("_frame.fault").isNull() | F.try_parse_json("_frame.fault").isNotNull()
    )
    is_complete = F.get("_frame._items", 1)["_end"] == sentinel
    payload = F.when(
        is_complete & is_well_formed, F.get("_frame._items", 0)
    ).dropFields("_end")
    return with_pushdown_barrier(wrapped, _frame=parsed).select(
        *messages.columns, payload.alias("payload")
    )


def decode_weather(messages: DataFrame) -> DataFrame:
    """Return one row per message, replacing ``value`` with its schema fields and ``weather_time``.

    Measures must be JSON numbers. Malformed messages are kept as rows with null fields.
    """
    decoded = with_payload(messages, WEATHER_MESSAGE).select(
        *_metadata(messages), "payload.*"
    )
    return with_pushdown_barrier(
        decoded, weather_time=parse_weather_time(F.col("timestamp"))
    )


def decode_weather_leniently(messages: DataFrame) -> DataFrame:
    """Decode like :func:`decode_weather`, but also accept quoted numbers and leave the timestamp as a string."""
    measures = [parse_decimal(F.col("payload")[name]).alias(name) for name in MEASURES]
    return with_payload(messages, _WEATHER_STRING_SCHEMA).select(
        *_metadata(messages), "payload.ciudad", "payload.timestamp", *measures
    )


def decode_headers(lines: DataFrame) -> DataFrame:
    """Add ``readable``, the envelope header fields, the ``aircraft`` count and ``aviation_time`` to each feed line."""
    return with_payload(lines, _HEADER_FIELDS).select(
        *lines.columns,
        F.col("payload").isNotNull().alias("readable"),
        *[f"payload.{name}" for name in _HEADER_FIELDS.names[1:]],
        F.array_size("payload.ac").alias("aircraft"),
        parse_aviation_time(F.col("payload.now")).alias("aviation_time"),
    )


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """Replace each feed line's ``value`` with its aircraft array ``ac``, ``now`` and ``aviation_time``."""
    # The parser would also produce null here, but at the cost of an exception for every aircraft on the ground.
    text = F.replace("value", F.lit('"alt_baro":"ground"'), F.lit('"alt_baro":null'))
    envelopes = with_payload(lines, _REPORT_FIELDS, text).select(
        *_metadata(lines), "payload.*"
    )
    return with_pushdown_barrier(
        envelopes, aviation_time=parse_aviation_time(F.col("now"))
    )


def decode_reports(lines: DataFrame) -> DataFrame:
    """Explode valid lines into one row per aircraft, with ``ac_index``, its fields, ``now`` and ``aviation_time``."""
    passthrough_cols = [*_metadata(lines), "now", "aviation_time"]
    return (
        decode_envelopes(lines)
        .select(*passthrough_cols, F.posexplode("ac").alias("ac_index", "report"))
        .select(*passthrough_cols, "ac_index", "report.*")
    )


def _metadata(messages: DataFrame) -> list[str]:
    return [name for name in messages.columns if name != "value"]
