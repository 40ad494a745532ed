"""Decoding landed messages into typed envelope columns, with a reject path.

Each message value is parsed once into a typed schema; those that don't fit it
are parsed again as VARIANT.  A row either decodes or gets a reject reason, never both,
so decoded plus rejected rows always equal the input.  Nothing is collected:
decoding is a narrow, per-row projection that scales with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions.times import parse_instant

REFERENCE_SOURCES = ("lines", "stations", "standard_routes")

ENVELOPE_COLUMNS = [
    "message_version",
    "source_name",
    "endpoint",
    "request_params",
    "fetched_at",
    "ingestion_batch_id",
    "response_status",
    "record_count",
    "content_hash",
    "payload_kind",
]

# Position record fields: (output column, JSON key, kind).
RECORD_FIELDS = [
    ("train_id", "TrainId", "string"),
    ("train_number", "TrainNumber", "string"),
    ("car_count", "CarCount", "int"),
    ("direction_num", "DirectionNum", "int"),
    ("circuit_id", "CircuitId", "int"),
    ("destination_station_code", "DestinationStationCode", "string"),
    ("line_code", "LineCode", "string"),
    ("seconds_at_location", "SecondsAtLocation", "int"),
    ("service_type", "ServiceType", "string"),
]
RECORD_COLUMNS = [name for name, _, _ in RECORD_FIELDS]

MESSAGE_KEY_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key"]
POSITION_DECODED_COLUMNS = MESSAGE_KEY_COLUMNS + ENVELOPE_COLUMNS + ["record_index"] + RECORD_COLUMNS
SNAPSHOT_DECODED_COLUMNS = MESSAGE_KEY_COLUMNS + ENVELOPE_COLUMNS + ["response_body"]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "reason"]


def record_columns(record: Column) -> list[Column]:
    """Typed position-record columns read from a record variant."""
    out = []
    for name, key, kind in RECORD_FIELDS:
        value = J.int_field(record, key) if kind == "int" else J.text_field(record, key)
        out.append(value.alias(name))
    return out


# Envelope schema for the fast path: every scalar is read as text (a JSON
# number becomes its decimal text) and typed afterwards, so a quoted "12" and
# a plain 12 read alike.  Rows the JSON reader cannot fit to this schema land
# in ``_corrupt`` and are decoded again through the VARIANT path below.
_RECORD_TEXT_SCHEMA = "struct<" + ",".join(f"{key}:string" for _, key, _ in RECORD_FIELDS) + ">"
_ENVELOPE_FIELDS = {
    "message_version": "int",
    "source_name": "string",
    "endpoint": "string",
    "request_params": "string",
    "fetched_at": "string",
    "ingestion_batch_id": "string",
    "response_status": "int",
    "record_count": "int",
    "content_hash": "string",
    "payload_kind": "string",
    "record_index": "int",
}
_ENVELOPE_TEXT_SCHEMA = ", ".join([*[f"{name} string" for name in _ENVELOPE_FIELDS], f"record {_RECORD_TEXT_SCHEMA}"])
# The JSON reader ignores text after a value, so each message is read as the only element of a list inside an
# object that ends with a mark: text after the message breaks the list, or adds an element, or hides the mark.
_WRAPPED_SCHEMA = f"message array<struct<{_ENVELOPE_TEXT_SCHEMA}>>, complete boolean, _corrupt string"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def _wrapped(value: Column) -> Column:
    return F.concat(F.lit('{"message":['), value, F.lit('],"complete":true}'))


def parse_message(value: Column) -> Column:
    """The VARIANT of a message that is one JSON value and nothing else, or NULL."""
    parsed = J.parse(_wrapped(value))
    alone = F.try_variant_get(parsed, "$.complete", "boolean") & F.try_variant_get(parsed, "$.message[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$.message[0]", "variant"))


def _record_texts(record: Column) -> Column:
    """The record's fields as the envelope schema has them, from a VARIANT."""
    return F.struct(*[J.text_field(record, key).alias(key) for _, key, _ in RECORD_FIELDS])


def _message_texts(message: Column) -> Column:
    """A message's fields as the envelope schema has them, from a VARIANT."""
    params = J.canonical_text(J.child(message, "request_params")).alias("request_params")
    texts = [params if name == "request_params" else J.text_field(message, name).alias(name) for name in _ENVELOPE_FIELDS]
    return F.struct(*texts, _record_texts(J.child(message, "record")).alias("record"))


def _typed(text: str, kind: str) -> Column:
    return J.integer_text(F.col(text)) if kind == "int" else F.col(text)


def _envelope(messages: DataFrame) -> DataFrame:
    """Message columns plus typed envelope fields and record fields.

    ``_bad_json`` is true when the value is not valid JSON at all.
    """
    # Each step is a projection of its own. In one, the VARIANT path would be repeated for every field, and Java
    # only interprets methods as long as that.
    wrapped = F.from_json(_wrapped(F.col("value")), _WRAPPED_SCHEMA, _JSON_OPTIONS)
    fitted = F.col("_w._corrupt").isNull() & F.col("_w.complete") & (F.size("_w.message") == 1)
    parsed = messages.select(*MESSAGE_KEY_COLUMNS, "value", wrapped.alias("_w")).select(
        *MESSAGE_KEY_COLUMNS, "value", F.coalesce(fitted, F.lit(False)).alias("_fitted"), F.get("_w.message", F.lit(0)).alias("_j")
    )
    # Only the rare rows that did not fit the schema are parsed again.
    parsed = parsed.withColumn("_slow", F.when(~F.col("_fitted"), parse_message(F.col("value"))))
    texts = F.when(F.col("_fitted"), F.col("_j")).otherwise(_message_texts(F.col("_slow")))
    bad = ~F.col("_fitted") & F.col("_slow").isNull()
    parsed = parsed.select(*MESSAGE_KEY_COLUMNS, "value", texts.alias("_m"), bad.alias("_bad_json"))
    params = F.col("_m.request_params")
    typed = parsed.select(
        *MESSAGE_KEY_COLUMNS,
        "value",
        *[_typed(f"_m.{name}", kind).alias(name) for name, kind in _ENVELOPE_FIELDS.items() if name not in ("fetched_at", "request_params")],
        F.col("_m.fetched_at").alias("_fetched_text"),
        F.when(params.startswith("{"), params).alias("params_text"),
        *[_typed(f"_m.record.{key}", kind).alias(name) for name, key, kind in RECORD_FIELDS],
        "_bad_json",
    )
    # ``_task`` is a cheap non-deterministic column that every reject reason
    # refers to (see ``_common_reason``).  A filter on a non-deterministic
    # input cannot be pushed below the projection that makes it, so the reject
    # filter stays above the single JSON parse; otherwise Catalyst would splice
    # the parse into the filter and into each field and parse values repeatedly.
    return typed.select(
        "*",
        F.from_json("params_text", "map<string,string>").alias("request_params"),
        parse_instant(F.col("_fetched_text")).alias("fetched_at"),
        F.spark_partition_id().alias("_task"),
    )


def _common_reason() -> Column:
    return (
        F.when(F.col("_bad_json"), F.lit("invalid JSON"))
        .when(F.col("ingestion_batch_id").isNull(), F.lit("missing ingestion_batch_id or not an object"))
        .when(F.col("_fetched_text").isNull(), F.lit("missing fetched_at"))
        .when(F.col("fetched_at").isNull(), F.lit("unreadable fetched_at"))
        .when(F.col("_task") < 0, F.lit("no task"))  # never true: ties the reason to the parse
    )


def classify_position_messages(messages: DataFrame) -> DataFrame:
    """Every position message with its decoded columns and a ``reason`` (NULL if decodable)."""
    env = _envelope(messages)
    return env.select(
        *MESSAGE_KEY_COLUMNS,
        *ENVELOPE_COLUMNS,
        "params_text",
        "value",
        "record_index",
        *RECORD_COLUMNS,
        _common_reason().alias("reason"),
    )


def decode_position_messages(messages: DataFrame) -> DataFrame:
    """Typed envelope and record columns of every decodable position message.

    Redeliveries and rows landed twice are kept; times are UTC instants.
    """
    return (
        classify_position_messages(messages)
        .where(F.col("reason").isNull())
        .select(*POSITION_DECODED_COLUMNS)
    )


def classify_snapshot_messages(messages: DataFrame) -> DataFrame:
    """Every reference message with decoded columns, body variant ``_body`` and ``reason``."""
    env = _envelope(messages)
    body = J.child(parse_message(F.col("value")), "response_body")
    with_body = env.select("*", body.alias("_body"))
    reason = F.coalesce(
        _common_reason(),
        F.when(
            ~F.coalesce(F.col("source_name").isin(*REFERENCE_SOURCES), F.lit(False)),
            F.lit("unknown source_name"),
        ),
        F.when(
            F.col("_body").isNull() | F.is_variant_null(F.col("_body")),
            F.lit("missing response_body"),
        ),
    )
    return with_body.select(
        *MESSAGE_KEY_COLUMNS,
        *ENVELOPE_COLUMNS,
        "params_text",
        "value",
        J.canonical_text(F.col("_body")).alias("response_body"),
        "_body",
        reason.alias("reason"),
    )


def decode_snapshot_messages(messages: DataFrame) -> DataFrame:
    """Typed envelope columns and the whole body (JSON text) of every decodable snapshot."""
    return (
        classify_snapshot_messages(messages)
        .where(F.col("reason").isNull())
        .select(*SNAPSHOT_DECODED_COLUMNS)
    )


def message_rejects(position_messages: DataFrame, reference_messages: DataFrame) -> DataFrame:
    """Messages of either topic family that do not decode, with a short reason."""
    pos = classify_position_messages(position_messages).where(F.col("reason").isNotNull())
    ref = classify_snapshot_messages(reference_messages).where(F.col("reason").isNotNull())
    return pos.select(*REJECT_COLUMNS).unionByName(ref.select(*REJECT_COLUMNS))


class StrictModeError(RuntimeError):
    """Raised by strict jobs when any input row is rejected."""


def raise_if_any(rejects: DataFrame, what: str) -> None:
    """Strict mode: fail the job when ``rejects`` has a row (one-row probe only)."""
    if rejects.limit(1).count() > 0:
        raise StrictModeError(f"{what}: rejected rows present")
