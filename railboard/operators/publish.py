"""Publishing polls as keyed messages: the producer side of the message path.

A position poll fans out into one message per train record (keyed by train,
so one train's messages stay ordered in one topic partition); a reference
poll becomes one snapshot message carrying the whole body.  Values are
compact JSON envelopes with NULL fields written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions.times import iso_utc_text
from railboard.operators.health import DEFAULT_AGENCY
from railboard.sources.polls import MESSAGE_VERSION, with_poll_metadata

FAN_OUT_COLUMNS = [
    "topic",
    "key",
    "ingestion_batch_id",
    "fetched_at",
    "record_count",
    "content_hash",
    "payload_kind",
    "record_index",
    "record",
]
SNAPSHOT_MESSAGE_COLUMNS = [
    "topic",
    "key",
    "payload_kind",
    "ingestion_batch_id",
    "fetched_at",
    "response_status",
    "record_count",
    "content_hash",
    "response_body",
]
MESSAGE_COLUMNS = ["topic", "key", "value"]


def topic_for(source_name: Column, agency: str = DEFAULT_AGENCY) -> Column:
    """``<agency>.<source_name>.raw``."""
    return F.concat(F.lit(f"{agency}."), source_name, F.lit(".raw"))


def record_key(record: Column, batch_id: Column) -> Column:
    """The record's TrainId when it is a non-empty JSON string, else the poll's batch id."""
    train = J.child(record, "TrainId")
    is_text = F.coalesce(F.schema_of_variant(train) == F.lit("STRING"), F.lit(False))
    text = F.try_variant_get(train, "$", "string")
    return F.when(is_text & (text != F.lit("")), text).otherwise(batch_id)


def _envelope_fields(kind: str) -> list[Column]:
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
        F.lit(kind).alias("payload_kind"),
    ]


def _position_records(position_polls: DataFrame, agency: str) -> DataFrame:
    meta = with_poll_metadata(position_polls.where(F.col("source_name") == "train_positions"))
    return meta.select(
        "*",
        F.posexplode(J.array_field(F.col("_body"), "TrainPositions")).alias("record_index", "_record"),
    ).select("*", topic_for(F.col("source_name"), agency).alias("topic"))


def fan_out_positions(position_polls: DataFrame, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """One keyed record message per element of each poll's ``TrainPositions`` array."""
    rows = _position_records(position_polls, agency)
    return rows.select(
        "topic",
        record_key(F.col("_record"), F.col("ingestion_batch_id")).alias("key"),
        "ingestion_batch_id",
        iso_utc_text(F.col("fetched_at")).alias("fetched_at"),
        "record_count",
        "content_hash",
        F.lit("record").alias("payload_kind"),
        "record_index",
        J.canonical_text(F.col("_record")).alias("record"),
    )


def snapshot_messages(reference_polls: DataFrame, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """One keyed snapshot message per reference poll, carrying its whole body."""
    meta = with_poll_metadata(reference_polls)
    return meta.select(
        topic_for(F.col("source_name"), agency).alias("topic"),
        F.concat(F.col("source_name"), F.lit(":"), F.col("ingestion_batch_id")).alias("key"),
        F.lit("snapshot").alias("payload_kind"),
        "ingestion_batch_id",
        iso_utc_text(F.col("fetched_at")).alias("fetched_at"),
        "response_status",
        "record_count",
        "content_hash",
        F.col("payload").alias("response_body"),
    )


_KEEP_NULLS = {"ignoreNullFields": "false"}


def publish_messages(position_polls: DataFrame, reference_polls: DataFrame, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """``topic, key, value`` rows for every fanned-out record and every snapshot.

    The value embeds the record or body as a JSON object (a VARIANT inside the
    envelope struct), so readers decode one document, not a quoted string.
    """
    records = _position_records(position_polls, agency)
    record_value = F.to_json(
        F.struct(*_envelope_fields("record"), F.col("record_index"), F.col("_record").alias("record")),
        _KEEP_NULLS,
    )
    positions = records.select(
        "topic",
        record_key(F.col("_record"), F.col("ingestion_batch_id")).alias("key"),
        record_value.alias("value"),
    )
    meta = with_poll_metadata(reference_polls)
    snapshot_value = F.to_json(
        F.struct(*_envelope_fields("snapshot"), F.col("_body").alias("response_body")), _KEEP_NULLS
    )
    snapshots = meta.select(
        topic_for(F.col("source_name"), agency).alias("topic"),
        F.concat(F.col("source_name"), F.lit(":"), F.col("ingestion_batch_id")).alias("key"),
        snapshot_value.alias("value"),
    )
    return positions.unionByName(snapshots)


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Offline sink: messages as Parquet, one folder per topic."""
    messages.write.mode(mode).partitionBy("topic").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages that ``write_messages`` left in a folder, of all topics."""
    return spark.read.schema("topic string, key string, value string").parquet(path).select("topic", "key", "value")


def write_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Broker sink: keys and values as UTF-8 text, the topic taken from each row.

    Needs the Spark Kafka connector on the classpath.
    """
    (
        messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
