"""Decoded messages, events and reference dimensions over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.operators import dimensions as dim_ops
from railboard.operators import events as event_ops
from railboard.plans.feeds import MessageFeed, PollFeed
from railboard.sources import messages as msg
from railboard.sources.tables import POLL_COLUMNS, Landing


def _check_strict(spark: SparkSession, folder: str, strict: bool) -> None:
    if strict:
        msg.raise_if_any(message_rejects(spark, folder), "landed messages")


def decode_position_messages(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every decodable position message as typed envelope and record columns.

    With ``strict`` the job fails when any landed message cannot be decoded.
    """
    _check_strict(spark, folder, strict)
    return MessageFeed(spark, folder).decoded


def decode_snapshot_messages(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every decodable reference message as typed envelope columns and its whole body."""
    _check_strict(spark, folder, strict)
    return MessageFeed(spark, folder).decoded_snapshots


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages of either topic family that cannot be decoded, with a reason."""
    land = Landing(spark, folder)
    return msg.message_rejects(land.position_messages, land.reference_messages)


def message_events(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed position events from the message path, one per event hash."""
    _check_strict(spark, folder, strict)
    return MessageFeed(spark, folder).events


def poll_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed position events from whole position polls, one per event hash."""
    return PollFeed(spark, folder).events


def position_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded position message flagged valid, or with its first failing rule."""
    return event_ops.with_event_identity(MessageFeed(spark, folder).decoded).select(
        "topic", "kafka_partition", "kafka_offset", "train_id", "circuit_id", "is_valid", "validation_error"
    )


def position_event_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded position message with its event hash."""
    return event_ops.with_event_identity(MessageFeed(spark, folder).decoded).select(
        "topic", "kafka_partition", "kafka_offset", "event_hash"
    )


def _poll_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return dim_ops.snapshots_from_polls(Landing(spark, folder).reference_polls)


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stations table folded over every stations poll, oldest first."""
    return dim_ops.station_dimension(_poll_snapshots(spark, folder))


def line_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Lines table folded over every lines poll, oldest first."""
    return dim_ops.line_dimension(_poll_snapshots(spark, folder))


def route_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Route circuit table from the newest routes poll."""
    return dim_ops.route_circuits(_poll_snapshots(spark, folder))


def reference_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reference snapshot elements left out of the dimensions for a NULL key field."""
    snapshots = _poll_snapshots(spark, folder).unionByName(MessageFeed(spark, folder).snapshots)
    return dim_ops.reference_rejects(snapshots)


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed poll of each source, whatever its status."""
    land = Landing(spark, folder)
    polls = land.position_polls.select(*POLL_COLUMNS).unionByName(land.reference_polls.select(*POLL_COLUMNS))
    order = F.struct("fetched_at", "ingestion_batch_id")
    # The newest keys are found first, so that only their bodies are carried on; a poll landed twice has several.
    newest = polls.groupBy("source_name").agg(F.max(order).alias("n")).select("source_name", "n.*")
    rest = [c for c in POLL_COLUMNS if c != "source_name"]
    return (
        polls.join(newest, newest.columns, "left_semi")
        .groupBy("source_name")
        .agg(F.max_by(F.struct(*rest), order).alias("p"))
        .select("source_name", *[F.col(f"p.{c}").alias(c) for c in rest])
    )
