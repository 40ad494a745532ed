"""Reading the landed raw tables of a feed.

A landing folder holds one Parquet dataset per table:

* ``position_messages`` / ``reference_messages`` - messages as taken off the
  position and reference topics: ``topic, kafka_partition, kafka_offset,
  broker_ts, key, value`` (value is the JSON envelope).
* ``position_polls`` / ``reference_polls`` - whole HTTP responses of the direct
  poller: ``source_name, endpoint, request_params, fetched_at,
  ingestion_batch_id, response_status, payload``.
* ``metric_samples`` - samples of a throughput benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.session import use_utc

POSITION_MESSAGES = "position_messages"
REFERENCE_MESSAGES = "reference_messages"
POSITION_POLLS = "position_polls"
REFERENCE_POLLS = "reference_polls"
METRIC_SAMPLES = "metric_samples"

MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key", "value"]
POLL_COLUMNS = [
    "source_name",
    "endpoint",
    "request_params",
    "fetched_at",
    "ingestion_batch_id",
    "response_status",
    "payload",
]


def table_path(folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder`` (columns are pruned by later projections)."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


class Landing:
    """The landed tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        use_utc(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def position_messages(self) -> DataFrame:
        return self.table(POSITION_MESSAGES)

    @property
    def reference_messages(self) -> DataFrame:
        return self.table(REFERENCE_MESSAGES)

    @property
    def position_polls(self) -> DataFrame:
        return self.table(POSITION_POLLS)

    @property
    def reference_polls(self) -> DataFrame:
        return self.table(REFERENCE_POLLS)

    @property
    def metric_samples(self) -> DataFrame:
        return self.table(METRIC_SAMPLES)
