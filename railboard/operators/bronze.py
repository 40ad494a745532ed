"""Raw (bronze) rows: one append-only row per landed poll or decoded message.

Both landing paths produce the same raw-row shape.  Rows are never
deduplicated here; ``raw_id`` is a deterministic 64-bit hash of
``(source_name, ingestion_batch_id, record_index)``, so a replayed load
yields the same ids instead of fresh sequence numbers.  Raw positions are
laid out by the UTC month of ``fetched_at`` (``fetch_month``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions.times import utc_month
from railboard.sources import messages as msg
from railboard.sources.polls import record_count, with_poll_metadata

RAW_COLUMNS = [
    "source_name",
    "fetch_month",
    "fetched_at",
    "response_status",
    "request_url",
    "request_params",
    "response_body",
    "record_count",
    "content_hash",
    "ingestion_batch_id",
    "record_index",
    "raw_id",
]

# What a raw row takes from a decoded position message.
MESSAGE_FIELDS = [
    "source_name",
    "fetched_at",
    "response_status",
    "endpoint",
    "params_text",
    "value",
    "content_hash",
    "ingestion_batch_id",
    "record_index",
]


def params_text(params: Column) -> Column:
    """Request parameters as a JSON object text; ``{}`` when missing or empty."""
    return F.coalesce(F.to_json(params), F.lit("{}"))


def raw_id(source_name: Column, batch_id: Column, record_index: Column) -> Column:
    return F.xxhash64(source_name, batch_id, record_index)


def _raw_select(
    source_name: Column,
    fetched_at: Column,
    status: Column,
    url: Column,
    params: Column,
    body: Column,
    count: Column,
    digest: Column,
    batch_id: Column,
    index: Column,
) -> list[Column]:
    return [
        source_name.alias("source_name"),
        utc_month(fetched_at).alias("fetch_month"),
        fetched_at.alias("fetched_at"),
        status.alias("response_status"),
        url.alias("request_url"),
        params.alias("request_params"),
        body.alias("response_body"),
        count.cast("int").alias("record_count"),
        digest.alias("content_hash"),
        batch_id.alias("ingestion_batch_id"),
        index.cast("int").alias("record_index"),
        raw_id(source_name, batch_id, index.cast("int")).alias("raw_id"),
    ]


def raw_rows_from_polls(polls: DataFrame, base_url: str = "") -> DataFrame:
    """One raw row per landed poll (positions and reference alike)."""
    meta = with_poll_metadata(polls)
    return meta.select(
        *_raw_select(
            F.col("source_name"),
            F.col("fetched_at"),
            F.col("response_status"),
            F.concat(F.lit(base_url), F.col("endpoint")),
            params_text(F.col("request_params")),
            F.col("payload"),
            F.col("record_count"),
            F.col("content_hash"),
            F.col("ingestion_batch_id"),
            F.lit(None).cast("int"),
        )
    )


def raw_rows_from_position_messages(classified: DataFrame, base_url: str = "") -> DataFrame:
    """One raw row per decodable position message; the body is the whole envelope."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        *_raw_select(
            F.col("source_name"),
            F.col("fetched_at"),
            F.col("response_status"),
            F.concat(F.lit(base_url), F.col("endpoint")),
            F.coalesce(F.col("params_text"), F.lit("{}")),
            F.col("value"),
            F.lit(1),
            F.col("content_hash"),
            F.col("ingestion_batch_id"),
            F.col("record_index"),
        )
    )


def raw_rows_from_snapshot_messages(classified: DataFrame, base_url: str = "") -> DataFrame:
    """One raw row per decodable snapshot; count and hash are recomputed from the body."""
    ok = classified.where(F.col("reason").isNull())
    return ok.select(
        *_raw_select(
            F.col("source_name"),
            F.col("fetched_at"),
            F.col("response_status"),
            F.concat(F.lit(base_url), F.col("endpoint")),
            F.coalesce(F.col("params_text"), F.lit("{}")),
            F.col("response_body"),
            record_count(F.col("source_name"), F.col("_body")),
            F.sha2(J.canonical_text(F.col("_body")), 256),
            F.col("ingestion_batch_id"),
            F.lit(None).cast("int"),
        )
    )


def raw_rows_from_messages(position_messages: DataFrame, reference_messages: DataFrame, base_url: str = "") -> DataFrame:
    """Raw rows of the message path: per position record and per reference snapshot."""
    pos = raw_rows_from_position_messages(msg.classify_position_messages(position_messages), base_url)
    ref = raw_rows_from_snapshot_messages(msg.classify_snapshot_messages(reference_messages), base_url)
    return pos.unionByName(ref)

