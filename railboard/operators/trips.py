"""Trips of trains along a track, and what follows from them: delays at stations and bunched trains.

A trip ends where a train changes its line or track, or is silent for long. Positions count at their fetch
time, so a late message can join or split trips, and redeliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.functions.rules import blank_to_null
from railboard.operators.asof import with_previous, with_running_max
from railboard.operators.medians import exact_medians
from railboard.operators.service import STOP, seconds_apart

SPLIT_AFTER_MINUTES = 10
BUNCHED_BELOW = 0.25


def with_trips(positions: DataFrame, minutes: float = SPLIT_AFTER_MINUTES) -> DataFrame:
    """Positions with the start of their trip and the step before them.

    ``begins_visit`` tells whether the train has just come to its current station; ``previous_seq_num`` is NULL for a
    trip's first position. A trip goes on while line and track stay the same and no more than ``minutes`` pass between
    two positions.
    """
    rows = with_previous(positions.drop("own_station"), ["train_id"], ["fetched_at"])
    goes_on = (
        (F.col("previous.line_code") == F.col("line_code"))
        & (F.col("previous.track_num") == F.col("track_num"))
        & (seconds_apart(F.col("fetched_at"), F.col("previous.fetched_at")) <= 60 * minutes)
    )
    stays = goes_on & F.col("previous.current_station_code").eqNullSafe(F.col("current_station_code"))
    marked = rows.select(
        *[c for c in rows.columns if c != "previous"],
        F.when(goes_on, F.col("previous.seq_num")).alias("previous_seq_num"),
        (~F.coalesce(stays, F.lit(False))).alias("begins_visit"),
        F.when(~F.coalesce(goes_on, F.lit(False)), F.col("fetched_at")).alias("trip_started_at"),
    )
    return with_running_max(marked, ["train_id"], "fetched_at", "trip_started_at")


def train_trips(positions: DataFrame) -> DataFrame:
    """One row per trip, from positions with trips: its ends, its positions and its running time."""
    trips = positions.groupBy("train_id", F.col("trip_started_at").alias("started_at"), "line_code", "track_num").agg(
        F.max("fetched_at").alias("ended_at"),
        F.min_by("current_station_code", "fetched_at").alias("from_station_code"),
        F.max_by("current_station_code", "fetched_at").alias("to_station_code"),
        F.count("*").alias("positions"),
    )
    return trips.select(
        "train_id",
        "started_at",
        "ended_at",
        "line_code",
        "track_num",
        "from_station_code",
        "to_station_code",
        "positions",
        seconds_apart(F.col("ended_at"), F.col("started_at")).alias("trip_seconds"),
    )


def station_visits(positions: DataFrame) -> DataFrame:
    """How long each train took from reaching a station to reaching the next one of its trip.

    The last visit of a trip has no length, so layovers are left out, as are places before a track's first station.
    """
    begun = positions.where("begins_visit").select(
        "train_id", "fetched_at", "trip_started_at", "line_code", "track_num", F.col("current_station_code").alias("station_code")
    )
    left = with_previous(begun, ["train_id"], ["fetched_at"]).where(F.col("previous.trip_started_at") == F.col("trip_started_at"))
    visits = left.select(
        "train_id",
        *[F.col(f"previous.{c}").alias(c) for c in STOP],
        F.col("previous.fetched_at").alias("begun_at"),
        seconds_apart(F.col("fetched_at"), F.col("previous.fetched_at")).alias("visit_seconds"),
    )
    return visits.where(blank_to_null(F.col("station_code")).isNotNull())


def delay_hotspots(visits: DataFrame) -> DataFrame:
    """Per hour, station and track: the time lost by visits that took longer than the median one there."""
    length = F.col("visit_seconds")
    usual = exact_medians(visits, STOP, "visit_seconds", "usual_seconds")
    return visits.join(usual, STOP).groupBy(F.date_trunc("hour", "begun_at").alias("hour_start"), *STOP).agg(
        F.count("*").alias("visits"),
        F.percentile(length, F.lit(0.5)).alias("median_seconds"),
        F.max("usual_seconds").alias("usual_seconds"),
        F.sum(F.greatest(length - F.col("usual_seconds"), F.lit(0.0))).alias("lost_seconds"),
    )


def train_bunching(headways: DataFrame, positions: DataFrame, share: float = BUNCHED_BELOW) -> DataFrame:
    """Trains that followed another at less than ``share`` of the station's median headway, by trip of the follower."""
    usual = exact_medians(headways, STOP, "headway_seconds", "_usual")
    bunched = headways.join(usual, STOP).where(F.col("headway_seconds") < F.lit(float(share)) * F.col("_usual"))
    trips = positions.select("train_id", F.col("fetched_at").alias("passed_at"), "trip_started_at")
    return bunched.join(trips, ["train_id", "passed_at"]).groupBy(
        F.col("train_id").alias("follower_train_id"), "trip_started_at", "leader_train_id", "line_code", "track_num"
    ).agg(
        F.min("passed_at").alias("first_bunched_at"),
        F.max("passed_at").alias("last_bunched_at"),
        F.count_distinct("station_code").alias("stations"),
        F.min("headway_seconds").alias("least_headway_seconds"),
    )
