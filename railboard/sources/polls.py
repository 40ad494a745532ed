"""Per-poll metadata: record counts, content hashes and message envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions.times import iso_utc_text

# The array that holds a source's records, by source name.
RECORD_ARRAY_KEYS = {
    "train_positions": "TrainPositions",
    "standard_routes": "StandardRoutes",
    "stations": "Stations",
    "lines": "Lines",
}

MESSAGE_VERSION = 1


def record_array(source_name: Column, body: Column) -> Column:
    """The body's record array for its source, as ``array<variant>``; NULL if absent."""
    out = None
    for source, key in RECORD_ARRAY_KEYS.items():
        arr = J.array_field(body, key)
        out = F.when(source_name == source, arr) if out is None else out.when(source_name == source, arr)
    return out


def record_count(source_name: Column, body: Column) -> Column:
    """Length of the source's record array; NULL for an unknown source or a non-array."""
    arr = record_array(source_name, body)
    return F.when(arr.isNotNull(), F.size(arr))


def poll_record_counts(polls: DataFrame) -> DataFrame:
    """One row per landed poll with the number of records its body carries."""
    return polls.select(
        "source_name",
        "ingestion_batch_id",
        "fetched_at",
        "response_status",
        record_count(F.col("source_name"), J.parse("payload")).alias("record_count"),
    )


def poll_fingerprints(polls: DataFrame) -> DataFrame:
    """One row per landed poll with the SHA-256 of its canonical JSON body."""
    return polls.select(
        "source_name",
        "ingestion_batch_id",
        "fetched_at",
        J.content_hash("payload").alias("content_hash"),
    )


def with_poll_metadata(polls: DataFrame) -> DataFrame:
    """Polls plus ``_body`` (parsed once), ``record_count`` and ``content_hash``."""
    parsed = polls.select("*", J.parse("payload").alias("_body"))
    return parsed.select(
        "*",
        record_count(F.col("source_name"), F.col("_body")).alias("record_count"),
        F.sha2(J.canonical_text(F.col("_body")), 256).alias("content_hash"),
    )


ENVELOPE_TEXT_COLUMNS = [
    "message_version",
    "source_name",
    "endpoint",
    "request_params",
    "fetched_at",
    "ingestion_batch_id",
    "response_status",
    "record_count",
    "content_hash",
]


def envelope_columns(meta: DataFrame) -> list[Column]:
    """Envelope fields of a poll carrying ``record_count`` and ``content_hash``."""
    return [
        F.lit(MESSAGE_VERSION).alias("message_version"),
        F.col("source_name"),
        F.col("endpoint"),
        F.col("request_params"),
        iso_utc_text(F.col("fetched_at")).alias("fetched_at"),
        F.col("ingestion_batch_id"),
        F.col("response_status"),
        F.col("record_count"),
        F.col("content_hash"),
    ]


def poll_envelopes(polls: DataFrame) -> DataFrame:
    """One envelope row per landed poll: version, metadata, fetch-time text, count, hash."""
    meta = with_poll_metadata(polls)
    return meta.select(*envelope_columns(meta))
