"""Feed health and per-line activity: the gold status tables.

Feed health reflects only each source's newest raw row: a failed newest
poll clears ``last_successful_fetch_at`` even if an older poll succeeded.
Line activity counts the board's trains per line; it samples the board and
does not aggregate events, so silent trains still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import rules
from railboard.operators.board import as_of_column

DEFAULT_AGENCY = "metro"

FEED_HEALTH_COLUMNS = [
    "source_name",
    "last_successful_fetch_at",
    "latest_record_count",
    "latest_response_status",
    "latest_content_hash",
    "refreshed_at",
]
FEED_HISTORY_COLUMNS = [
    "source_name",
    "observed_at",
    "latest_record_count",
    "latest_response_status",
    "latest_content_hash",
    "refreshed_at",
]
LINE_ACTIVITY_COLUMNS = [
    "window_start",
    "window_end",
    "line_code",
    "line_name",
    "active_trains",
    "stale_trains",
    "location_unavailable_trains",
    "normal_service_trains",
    "no_passenger_trains",
    "refreshed_at",
]

# Newest raw row: greatest fetch time, then batch id, then record index
# (NULL record indexes sort lowest, so they lose ties).
RAW_ORDER = ["fetched_at", "ingestion_batch_id", "record_index"]
HEALTH_FIELDS = ["fetched_at", "response_status", "record_count", "content_hash"]


def feed_name(source_name: Column, agency: str = DEFAULT_AGENCY) -> Column:
    return F.concat(F.lit(f"{agency}_"), source_name)


def last_success(status: Column, fetched_at: Column) -> Column:
    return F.when(status < 400, fetched_at)


def newest_raw_per_source(raw: DataFrame) -> DataFrame:
    """One row per raw source: the newest row's health fields."""
    newest = F.max_by(F.struct(*HEALTH_FIELDS), F.struct(*RAW_ORDER)).alias("n")
    return raw.groupBy("source_name").agg(newest).select("source_name", "n.*")


def feed_health(raw: DataFrame, as_of, agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Feed health per source from the newest raw row of each source."""
    newest = newest_raw_per_source(raw)
    return newest.select(
        feed_name(F.col("source_name"), agency).alias("source_name"),
        last_success(F.col("response_status"), F.col("fetched_at")).alias("last_successful_fetch_at"),
        F.col("record_count").alias("latest_record_count"),
        F.col("response_status").alias("latest_response_status"),
        F.col("content_hash").alias("latest_content_hash"),
        as_of_column(as_of).alias("refreshed_at"),
    )


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def line_counts(board: DataFrame, group: list[str]) -> DataFrame:
    """Per-line train counts of board-shaped rows, grouped by ``group`` + line code."""
    return board.groupBy(*group, "line_code").agg(
        F.max("line_name").alias("line_name"),
        F.count(F.lit(1)).cast("int").alias("active_trains"),
        count_if(F.col("freshness_status") == rules.STALE).cast("int").alias("stale_trains"),
        count_if(F.col("current_location") == rules.LOCATION_UNAVAILABLE)
        .cast("int")
        .alias("location_unavailable_trains"),
        count_if(F.col("service_status") == "Normal").cast("int").alias("normal_service_trains"),
        count_if(F.col("service_status") == "NoPassengers").cast("int").alias("no_passenger_trains"),
    )


def minute_window(ts: Column) -> tuple[Column, Column]:
    start = F.date_trunc("minute", ts)
    return start, start + F.expr("INTERVAL 1 MINUTE")


def line_activity(board: DataFrame, as_of) -> DataFrame:
    """Per-line counts of the board, stamped with the UTC minute of ``as_of``."""
    as_of_ts = as_of_column(as_of)
    start, end = minute_window(as_of_ts)
    return line_counts(board, []).select(
        start.alias("window_start"),
        end.alias("window_end"),
        "line_code",
        "line_name",
        "active_trains",
        "stale_trains",
        "location_unavailable_trains",
        "normal_service_trains",
        "no_passenger_trains",
        as_of_ts.alias("refreshed_at"),
    )
