"""Poll metadata, producer messages and raw loads over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import bronze
from railboard.operators import publish
from railboard.operators.health import DEFAULT_AGENCY
from railboard.sources import polls as poll_ops
from railboard.session import new_run_dir
from railboard.sources.tables import POLL_COLUMNS, Landing


def landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Position and reference polls as one frame."""
    land = Landing(spark, folder)
    return land.position_polls.select(*POLL_COLUMNS).unionByName(land.reference_polls.select(*POLL_COLUMNS))


def poll_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of records in each landed poll body."""
    return poll_ops.poll_record_counts(landed_polls(spark, folder))


def poll_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical-JSON content hash of each landed poll."""
    return poll_ops.poll_fingerprints(landed_polls(spark, folder))


def poll_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope metadata of each landed poll."""
    return poll_ops.poll_envelopes(landed_polls(spark, folder))


def fan_out_positions(spark: SparkSession, folder: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """One keyed record message per train record of each position poll."""
    return publish.fan_out_positions(Landing(spark, folder).position_polls, agency)


def snapshot_messages(spark: SparkSession, folder: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """One keyed snapshot message per reference poll."""
    return publish.snapshot_messages(Landing(spark, folder).reference_polls, agency)


def message_publish(spark: SparkSession, folder: str, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Publish every landed poll as ``topic, key, value`` messages to a new folder; return them as written."""
    land = Landing(spark, folder)
    topics = new_run_dir(spark, "topics")
    publish.write_messages(publish.publish_messages(land.position_polls, land.reference_polls, agency), topics)
    return publish.read_messages(spark, topics)


def poll_bronze_load(spark: SparkSession, folder: str, base_url: str = "") -> DataFrame:
    """One raw row per landed poll, positions and reference alike."""
    return bronze.raw_rows_from_polls(landed_polls(spark, folder), base_url)


def message_bronze_load(spark: SparkSession, folder: str, base_url: str = "") -> DataFrame:
    """One raw row per decodable message: per position record and per reference snapshot."""
    land = Landing(spark, folder)
    return bronze.raw_rows_from_messages(land.position_messages, land.reference_messages, base_url)
