"""What trains did over time: stations passed, headways between trains, station coverage, silent trains.

All of it follows from each train's successive valid reports. Reports count at their fetch time, so late
messages fall into place and redeliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import rules
from railboard.functions.rules import blank_to_null
from railboard.operators.asof import with_previous
from railboard.operators.board import as_of_column
from railboard.operators.dimensions import Dimensions
from railboard.operators.placement import place_trains, route_lookups

STOP = ["line_code", "track_num", "station_code"]


def seconds_apart(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)


def reports(events: DataFrame, columns: list[str]) -> DataFrame:
    """One valid event per train and fetch time, the one that the train board would prefer."""
    order = ["ingestion_batch_id", "record_index", "event_hash"]
    newest = F.max(F.struct(*order, *columns)).alias("e")
    return events.where("is_valid").groupBy("train_id", "fetched_at").agg(newest).select("train_id", "fetched_at", *[f"e.{c}" for c in columns])


def track_stations(routes: DataFrame) -> DataFrame:
    """The rows of the route table that are stations."""
    return routes.where(blank_to_null(F.col("station_code")).isNotNull())


def train_positions(events: DataFrame, dims: Dimensions) -> DataFrame:
    """Each train's places on the network; reports that match no circuit are left out.

    ``own_station`` is the matched circuit's, ``current_station_code`` the station at or behind it, as on the board.
    """
    placed = place_trains(reports(events, ["line_code", "direction_num", "circuit_id"]), route_lookups(dims.routes))
    current = F.coalesce(blank_to_null(F.col("match.station_code")), F.col("match.previous_station_code"))
    return placed.where(F.col("match").isNotNull()).select(
        "train_id",
        "fetched_at",
        "line_code",
        "match.track_num",
        "match.seq_num",
        F.col("match.station_code").alias("own_station"),
        current.alias("current_station_code"),
    )


def station_passes(positions: DataFrame, dims: Dimensions) -> DataFrame:
    """When each train passed each station.

    A train that has moved along a track passes the stations between its last place and the new one,
    whichever way it goes. A train that is new on a track passes the station it stands at, if any.
    """
    moves = with_previous(positions.drop("current_station_code"), ["train_id"], ["fetched_at"])
    # A track has some dozens of stations; they come as one list, so that no move meets a row for each.
    stops = track_stations(dims.routes).groupBy(F.col("line_code").alias("_line"), F.col("track_num").alias("_track")).agg(
        F.collect_set(F.struct("seq_num", "station_code")).alias("_stops")
    )
    before, now = F.col("previous.seq_num"), F.col("seq_num")
    goes_on = (F.col("previous.line_code") == F.col("line_code")) & (F.col("previous.track_num") == F.col("track_num"))

    def passed(stop: Column) -> Column:
        at = stop["seq_num"]
        return ((at > before) & (at <= now)) | ((at < before) & (at >= now))

    between = F.transform(F.filter("_stops", passed), lambda stop: stop["station_code"])
    own = F.array_compact(F.array(blank_to_null(F.col("own_station"))))
    passes = moves.join(stops, (F.col("line_code") == F.col("_line")) & (F.col("track_num") == F.col("_track")), "left").select(
        "train_id",
        "line_code",
        "track_num",
        F.explode(F.array_distinct(F.when(goes_on, between).otherwise(own))).alias("station_code"),
        F.col("fetched_at").alias("passed_at"),
    )
    return with_station_names(passes, dims).select("train_id", *STOP, "station_name", "passed_at")


def with_station_names(rows: DataFrame, dims: Dimensions) -> DataFrame:
    return rows.join(dims.stations.select("station_code", "station_name"), "station_code", "left")


def with_headways(passes: DataFrame) -> DataFrame:
    """Passes with ``headway_seconds`` since the train before, ``leader_train_id``, at the same station and track.

    Both are NULL for the first pass, and for one directly after another by the same train.
    """
    rows = with_previous(passes.select(*STOP, "passed_at", "train_id"), STOP, ["passed_at", "train_id"])
    other = F.col("previous.train_id") != F.col("train_id")
    return rows.select(
        *STOP,
        "passed_at",
        "train_id",
        F.when(other, F.col("previous.train_id")).alias("leader_train_id"),
        F.when(other, seconds_apart(F.col("passed_at"), F.col("previous.passed_at"))).alias("headway_seconds"),
    )


def headway_by_line(passes: DataFrame) -> DataFrame:
    """Per minute and line, the number of headways and their exact median."""
    gaps = with_headways(passes).where(F.col("headway_seconds").isNotNull())
    return gaps.groupBy(F.date_trunc("minute", "passed_at").alias("window_start"), "line_code").agg(
        F.count("*").alias("headways"), F.percentile("headway_seconds", F.lit(0.5)).alias("median_headway_seconds")
    )


def station_coverage(passes: DataFrame, dims: Dimensions) -> DataFrame:
    """Per station and track: trains that served it, when last, and how regular they were; unserved stations too."""
    gap = F.col("headway_seconds")
    served = with_headways(passes).groupBy(*STOP).agg(
        F.count("*").alias("passes"),
        F.count_distinct("train_id").alias("trains"),
        F.max("passed_at").alias("last_passed_at"),
        F.avg(gap).alias("mean_headway_seconds"),
        F.var_pop(gap).alias("headway_variance"),
        F.max(gap).alias("longest_headway_seconds"),
    )
    stops = with_station_names(track_stations(dims.routes).select(*STOP).distinct(), dims)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("passes", "trains")]
    figures = ["last_passed_at", "mean_headway_seconds", "headway_variance", "longest_headway_seconds"]
    return stops.join(served, STOP, "left").select(*STOP, "station_name", *counts, *figures)


def stale_spells(events: DataFrame, as_of, minutes: float, stale_after_seconds: float = rules.STALE_AFTER_SECONDS) -> DataFrame:
    """Spells of more than ``minutes`` in which a train was stale, ended ones and those that last at ``as_of``."""
    seen = reports(events, ["line_code"])
    ended = with_previous(seen, ["train_id"], ["fetched_at"]).where(F.col("previous").isNotNull()).select(
        "train_id", "previous.line_code", F.col("previous.fetched_at").alias("last_seen_at"), F.col("fetched_at").alias("resumed_at")
    )
    newest = seen.groupBy("train_id").agg(F.max(F.struct("fetched_at", "line_code")).alias("r"))
    lasting = newest.select("train_id", "r.line_code", F.col("r.fetched_at").alias("last_seen_at"), F.lit(None).cast("timestamp").alias("resumed_at"))
    silent = seconds_apart(F.coalesce("resumed_at", as_of_column(as_of)), F.col("last_seen_at")) - F.lit(float(stale_after_seconds))
    return ended.unionByName(lasting).select(
        F.coalesce(blank_to_null(F.col("line_code")), F.lit(rules.UNASSIGNED_LINE)).alias("line_code"),
        "train_id",
        "last_seen_at",
        "resumed_at",
        silent.alias("stale_seconds"),
    ).where(F.col("stale_seconds") > 60 * minutes)


def poll_completeness(decoded: DataFrame) -> DataFrame:
    """Per published poll: records announced, received and missing, and how long delivery took.

    A record arrives with its first message; later copies add nothing.
    """
    records = decoded.groupBy("ingestion_batch_id", "record_index").agg(
        F.min("fetched_at").alias("fetched_at"), F.max("record_count").alias("announced"), F.min("broker_ts").alias("arrived_at")
    )
    known = F.col("record_index").isNotNull()
    polls = records.groupBy("ingestion_batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.max("announced").alias("expected_records"),
        F.count("record_index").alias("received_records"),
        F.max(F.when(known, F.col("arrived_at"))).alias("complete_at"),
    )
    missing = F.greatest(F.col("expected_records") - F.col("received_records"), F.lit(0))
    return polls.select(
        "ingestion_batch_id",
        "fetched_at",
        "expected_records",
        "received_records",
        F.when(F.col("expected_records").isNotNull(), missing).alias("missing_records"),
        seconds_apart(F.col("complete_at"), F.col("fetched_at")).alias("delivery_seconds"),
    )
