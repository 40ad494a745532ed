"""Position events: typed candidates, event hashes, validity, dedup and latest per train.

Candidates come from decoded position messages (one record each) or from
exploding whole position polls.  Dedup and latest-per-train are aggregations,
not windows: Spark combines rows in each task before the shuffle (by sorting,
as the values are structs), so a train that reports many times per poll (a
hot key) reaches the reducer that owns its key as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import jsonpath as J
from railboard.functions import rules
from railboard.sources.messages import RECORD_COLUMNS, record_columns

EVENT_COLUMNS = [
    "event_hash",
    "ingestion_batch_id",
    "fetched_at",
    "record_index",
    "train_id",
    "train_number",
    "line_code",
    "direction_num",
    "circuit_id",
    "destination_station_code",
    "seconds_at_location",
    "service_type",
    "car_count",
    "is_valid",
    "validation_error",
]


def with_event_identity(candidates: DataFrame) -> DataFrame:
    """Add ``event_hash``, ``validation_error`` and ``is_valid`` to typed candidates."""
    error = rules.validation_error(F.col("train_id"), F.col("circuit_id"))
    return candidates.select(
        "*",
        rules.event_hash(*[F.col(c) for c in rules.EVENT_HASH_FIELDS]).alias("event_hash"),
        error.alias("validation_error"),
        error.isNull().alias("is_valid"),
    )


def candidates_from_messages(decoded: DataFrame) -> DataFrame:
    """One event candidate per decoded position message (NULL fields without a record)."""
    base = decoded.select("ingestion_batch_id", "fetched_at", "record_index", *RECORD_COLUMNS)
    return with_event_identity(base)


def candidates_from_polls(position_polls: DataFrame) -> DataFrame:
    """One event candidate per element of each poll's ``TrainPositions`` array."""
    exploded = position_polls.select(
        "ingestion_batch_id",
        "fetched_at",
        F.posexplode(J.array_field(J.parse("payload"), "TrainPositions")).alias(
            "record_index", "_r"
        ),
    )
    typed = exploded.select(
        "ingestion_batch_id", "fetched_at", "record_index", *record_columns(F.col("_r"))
    )
    return with_event_identity(typed)


def _distinct_events(candidates: DataFrame) -> DataFrame:
    """One event per hash, with the newest fetch time of its copies."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_hash", "record_index")]
    first = F.min(F.struct("record_index", *rest)).alias("e")
    return candidates.groupBy("event_hash").agg(first, F.max("fetched_at").alias("newest_fetched_at")).select(
        "event_hash", *[F.col(f"e.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_hash"], "newest_fetched_at"
    )


def dedupe_events(candidates: DataFrame) -> DataFrame:
    """One event per ``event_hash``: the candidate with the lowest ``record_index``.

    The remaining columns break ties deterministically, so identical copies
    and redeliveries collapse to one row.
    """
    return _distinct_events(candidates).select(*EVENT_COLUMNS)


def new_events(batch_events: DataFrame, existing: DataFrame) -> DataFrame:
    """Events of a batch whose hash is not stored yet (insert-if-absent)."""
    return batch_events.join(existing.select("event_hash"), "event_hash", "left_anti")


def train_states(candidates: DataFrame) -> DataFrame:
    """One row per train: its newest valid event and the newest fetch time of all its events.

    The greatest ``newest_fetched_at`` is the newest fetch time of the whole
    feed, invalid events included.  A train without a valid event (or the
    events without a train) has ``is_valid`` NULL.
    """
    return _latest(_distinct_events(candidates), F.max("newest_fetched_at").alias("newest_fetched_at"))


def latest_positions(events: DataFrame) -> DataFrame:
    """Each train's newest valid event over all history.

    Order: greatest ``fetched_at``, then ``ingestion_batch_id``, then
    ``record_index``; the event hash settles any remaining tie.  A newer
    invalid event never hides an older valid one.
    """
    return _latest(events.where("is_valid")).select(*EVENT_COLUMNS)


def _latest(events: DataFrame, *more: Column) -> DataFrame:
    order = ["fetched_at", "ingestion_batch_id", "record_index", "event_hash"]
    rest = [c for c in EVENT_COLUMNS if c not in order and c != "train_id"]
    newest = F.max(F.when(F.col("is_valid"), F.struct(*order, *rest))).alias("e")
    return events.groupBy("train_id").agg(newest, *more).select("*", "e.*").drop("e")
