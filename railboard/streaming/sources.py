"""Streaming sources for the message topics: a broker, or landed message files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.operators.health import DEFAULT_AGENCY
from railboard.session import use_utc

MESSAGE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, key string, value string"
)
MESSAGE_COLUMNS_ORDER = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key", "value"]
REFERENCE_SOURCES = ("lines", "stations", "standard_routes")


def position_topic(agency: str = DEFAULT_AGENCY) -> str:
    return f"{agency}.train_positions.raw"


def reference_topics(agency: str = DEFAULT_AGENCY) -> list[str]:
    return [f"{agency}.{source}.raw" for source in REFERENCE_SOURCES]


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """Messages of ``topics`` from a broker, from the earliest offset, as message columns.

    Needs the Spark Kafka connector on the classpath.
    """
    use_utc(spark)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def file_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed messages as a stream: each Parquet file of the table at ``path`` is read once, oldest first.

    The table may be one file or a folder of part files; ``path`` may also be a pattern.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not set(path) & set("*?[{"):
        # A stream takes a folder or a pattern; as a pattern the path may also name a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def published_message_stream(spark: SparkSession, path: str, topics: list[str]) -> DataFrame:
    """Messages of ``topics`` from a folder that holds one folder for each topic (``operators.publish.write_messages``)."""
    use_utc(spark)
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(path).where(F.col("topic").isin(*topics))
