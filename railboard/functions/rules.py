"""Position rules: event identity, validity, freshness and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railboard.functions.times import age_micros

# Validation messages, in the order the rules are tested.
MISSING_TRAIN_ID = "missing TrainId"
MISSING_CIRCUIT_ID = "missing CircuitId"

# Direction numbers and their display labels.
DIRECTION_LABELS = {1: "Northbound / Eastbound", 2: "Southbound / Westbound"}

# Freshness statuses and the default threshold in seconds.
FRESH = "fresh"
STALE = "stale"
STALE_AFTER_SECONDS = 45

# Board defaults for trains without a usable line.
UNASSIGNED_LINE = "UNASSIGNED"
UNASSIGNED_LINE_NAME = "Unassigned / Non-Revenue"
LOCATION_UNAVAILABLE = "Location unavailable"

# Fields of the event hash, in hash order.
EVENT_HASH_FIELDS = (
    "ingestion_batch_id",
    "train_id",
    "train_number",
    "line_code",
    "direction_num",
    "circuit_id",
    "destination_station_code",
    "seconds_at_location",
)


def blank_to_null(c: Column) -> Column:
    """NULL for NULL or the empty string; other text unchanged (no trimming)."""
    return F.when(c != F.lit(""), c)


def validation_error(train_id: Column, circuit_id: Column) -> Column:
    """First failing rule of a position record, or NULL when it is valid.

    An empty train id counts as missing; circuit 0 and id ``"0"`` are valid.
    """
    return F.when(blank_to_null(train_id).isNull(), F.lit(MISSING_TRAIN_ID)).when(
        circuit_id.isNull(), F.lit(MISSING_CIRCUIT_ID)
    )


def event_hash(*fields: Column) -> Column:
    """SHA-256 hex of the compact JSON array of the given typed fields.

    Each value is cast to VARIANT so strings are quoted, integers stay plain and
    NULL is ``null``; NULL and ``""`` therefore hash differently.
    """
    return F.sha2(F.to_json(F.array(*[f.cast("variant") for f in fields])), 256)


def direction_label(direction_num: Column) -> Column:
    """Text label of a direction number; NULL for any other number or NULL."""
    return F.when(direction_num == 1, F.lit(DIRECTION_LABELS[1])).when(
        direction_num == 2, F.lit(DIRECTION_LABELS[2])
    )


def freshness_status(as_of: Column, last_seen_at: Column, stale_after_seconds: float) -> Column:
    """``stale`` when the age is strictly above the threshold, to the microsecond."""
    limit = F.lit(int(round(stale_after_seconds * 1_000_000)))
    return F.when(age_micros(as_of, last_seen_at) > limit, F.lit(STALE)).otherwise(F.lit(FRESH))


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``"12.3%"``: one decimal, rounded half to even from the double quotient."""
    return F.concat(F.format_number((numerator / denominator) * F.lit(100.0), 1), F.lit("%"))
