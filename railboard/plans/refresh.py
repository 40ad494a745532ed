"""Incremental refresh of the stored tables, shared by the batch job and the streams.

One *load* (a direct-poll run or a stream micro-batch) goes through these
steps, each a DataFrame job:

1. raw rows appended (``raw``, partitioned by source and UTC month);
2. reference snapshots applied: stations and lines upserted by code, routes
   replaced by the newest routes snapshot seen so far, element rejects kept
   apart (``reference_rejects``);
3. position events inserted only when their hash is new (anti-join against
   the events of earlier loads), invalid ones kept and flagged;
4. the latest valid event per train merged with the new events;
5. the board rebuilt from that state and the dimensions;
6. feed state (newest raw row per source) merged and feed health rebuilt;
7. optionally, line and feed history sampled at a given time.

Several jobs may run on the same tables at once, in any order.  Steps 1, 2, 4
and the newest raw row per source are merged by taking a maximum, so it
doesn't matter which job commits first.  The rest (``settle``) follows from
the tables of all jobs and is done again if another job commits meanwhile.
Work per load is proportional to the load plus the keyed state (trains,
stations, sources), never to the whole history, except for the anti-join
against stored events, which reads only event hashes of the load's dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.functions import rules
from railboard.operators import health
from railboard.operators import dimensions as dim_ops
from railboard.operators import events as event_ops
from railboard.operators.board import build_board, max_instant_micros, as_of_column
from railboard.plans.warehouse import Load, Snapshot, Warehouse
from railboard.sources.messages import raise_if_any

RAW = "raw"
EVENTS = "events"
REJECTS = "message_rejects"
REFERENCE_REJECTS = "reference_rejects"
STATIONS = "stations"
LINES = "lines"
ROUTES = "routes"
ROUTES_APPLIED = "routes_applied"
LATEST = "latest_positions"
BOARD = "train_board"
FEED_STATE = "feed_state"
FEED_HEALTH = "feed_health"
LINE_HISTORY = "line_history"
FEED_HISTORY = "feed_history"
CLOCK = "clock"
FETCH_DATE = "fetch_date"

EVENT_SCHEMA = (
    "event_hash string, ingestion_batch_id string, fetched_at timestamp, record_index int, train_id string, "
    "train_number string, line_code string, direction_num int, circuit_id int, destination_station_code string, "
    "seconds_at_location int, service_type string, car_count int, is_valid boolean, validation_error string"
)
SNAPSHOT_SCHEMA = "source_name string, fetched_at timestamp, ingestion_batch_id string, response_status int, body_text string"
ROUTE_SCHEMA = "line_code string, track_num int, seq_num int, circuit_id int, station_code string, source_batch_id string"


@dataclass
class RefreshSettings:
    agency: str = health.DEFAULT_AGENCY
    stale_after_seconds: float = rules.STALE_AFTER_SECONDS
    strict: bool = False


# Raw rows --------------------------------------------------------------------

def append_raw(load: Load, raw: DataFrame) -> DataFrame:
    """Append this load's raw rows and return them as stored."""
    return load.append(raw, RAW, ("source_name", "fetch_month"))


# Reference data ----------------------------------------------------------------

def apply_reference(load: Load, snapshots: DataFrame, settings: RefreshSettings) -> None:
    """Fold this load's snapshots into the stations, the lines and the newest routes snapshot."""
    snaps = dim_ops.distinct_snapshots(snapshots)
    rejects = load.append(dim_ops.reference_rejects(snaps), REFERENCE_REJECTS)
    if settings.strict:
        raise_if_any(rejects, "reference snapshots")

    load.replace(dim_ops.station_state(snaps, load.base.table(STATIONS)), STATIONS)
    load.replace(dim_ops.line_state(snaps, load.base.table(LINES)), LINES)
    newest = snaps.where(F.col("source_name") == "standard_routes").select(*dim_ops.SNAPSHOT_COLUMNS)
    applied = load.base.table(ROUTES_APPLIED)
    candidates = newest if applied is None else newest.unionByName(applied)
    load.replace(dim_ops.latest_snapshot_per_source(candidates), ROUTES_APPLIED)


def current_dimensions(tables: Load | Snapshot) -> dim_ops.Dimensions:
    stations, lines, routes = (tables.table(name) for name in (STATIONS, LINES, ROUTES))
    if routes is None:
        routes = tables.spark.createDataFrame([], ROUTE_SCHEMA)
    none = tables.spark.createDataFrame([], SNAPSHOT_SCHEMA)
    # Jobs that ran at the same time leave a version each, which are folded here.
    return dim_ops.Dimensions(
        stations=dim_ops.station_state(none, stations).select(*dim_ops.STATION_COLUMNS),
        lines=dim_ops.line_state(none, lines).select(*dim_ops.LINE_COLUMNS),
        routes=routes,
    )


# Events and latest positions -----------------------------------------------------

def advance_clock(load: Load, fetch_times: DataFrame) -> None:
    """Advance the feed's clock: the newest ``fetched_at`` seen, which is the default reference time."""
    clock = fetch_times.select(F.col("fetched_at").alias("newest_fetched_at"))
    before = load.base.table(CLOCK)
    if before is not None:
        clock = clock.unionByName(before)
    load.replace(clock.agg(F.max("newest_fetched_at").alias("newest_fetched_at")), CLOCK)


def insert_events(load: Load, candidates: DataFrame) -> None:
    """Insert new events of this load and merge them into the latest-per-train state."""
    # Copies of an event share its poll (the hash covers the batch id) and so
    # its fetch time: stored events are partitioned by UTC fetch date and the
    # anti-join also matches the date, letting Spark prune the stored events
    # to the dates present in this load instead of reading all history.
    new = event_ops.dedupe_events(candidates).withColumn(FETCH_DATE, F.to_date("fetched_at"))
    stored = load.base.table(EVENTS)
    if stored is not None:
        # One date range, found with an aggregate, becomes a static partition filter.
        day = F.to_date("fetched_at")
        first, last = candidates.agg(F.min(day), F.max(day)).first()
        relevant = stored.where(F.col(FETCH_DATE).between(F.lit(first), F.lit(last)))
        new = new.join(relevant.select("event_hash", FETCH_DATE), ["event_hash", FETCH_DATE], "left_anti")
    merged = load.append(new, EVENTS, (FETCH_DATE,)).select(*event_ops.EVENT_COLUMNS)

    previous = load.base.table(LATEST)
    if previous is not None:
        merged = merged.unionByName(previous)
    load.replace(event_ops.latest_positions(merged), LATEST)


def newest_fetch_micros(load: Load) -> int | None:
    clock = load.table(CLOCK)
    return None if clock is None else max_instant_micros(clock, "newest_fetched_at")


def stored_events(wh: Warehouse) -> DataFrame | None:
    events = wh.current(EVENTS)
    return None if events is None else events.select(*event_ops.EVENT_COLUMNS)


# Board and feed health ------------------------------------------------------------

def rebuild_board(load: Load, as_of, settings: RefreshSettings) -> DataFrame:
    """The board from the newest positions and reference data of all jobs."""
    if ROUTES_APPLIED in load.written:
        load.replace(dim_ops.route_circuits(load.table(ROUTES_APPLIED)), ROUTES)
    latest = load.table(LATEST)
    if latest is None:
        latest = load.spark.createDataFrame([], EVENT_SCHEMA)
    board = build_board(event_ops.latest_positions(latest), current_dimensions(load), as_of, settings.stale_after_seconds)
    return load.replace(board, BOARD)


def apply_feed_state(load: Load, raw: DataFrame) -> None:
    """Merge this load's raw rows into the newest-row-per-source state."""
    fields = ["source_name", *health.HEALTH_FIELDS, "ingestion_batch_id", "record_index"]
    rows = raw.select(*fields)
    previous = load.base.table(FEED_STATE)
    if previous is not None:
        rows = rows.unionByName(previous)
    keep = [c for c in fields if c != "source_name"]
    newest = F.max_by(F.struct(*keep), F.struct(*health.RAW_ORDER)).alias("r")
    load.replace(rows.groupBy("source_name").agg(newest).select("source_name", "r.*"), FEED_STATE)


def rebuild_feed_health(load: Load, as_of, settings: RefreshSettings) -> DataFrame:
    """Feed health of every job's feeds; without ``as_of`` the reference time is the newest fetch time of any source."""
    state = load.table(FEED_STATE)
    if as_of is None:
        as_of = max_instant_micros(state, "fetched_at")
    return load.replace(health.feed_health(state, as_of, settings.agency), FEED_HEALTH)


def sample_history(load: Load, board: DataFrame, feed_health: DataFrame, observed_micros: int | None) -> None:
    """Stamp line activity and feed health at ``observed`` and append them as this load's samples.

    A load without positions has no sample time and appends no rows.
    """
    observed = as_of_column(observed_micros)
    load.append(health.line_activity(board, observed_micros).where(observed.isNotNull()), LINE_HISTORY)
    feed_rows = feed_health.where(observed.isNotNull()).select(
        "source_name",
        observed.alias("observed_at"),
        "latest_record_count",
        "latest_response_status",
        "latest_content_hash",
        observed.alias("refreshed_at"),
    )
    load.append(feed_rows, FEED_HISTORY)


HISTORY_KEYS = {LINE_HISTORY: ["window_start", "line_code"], FEED_HISTORY: ["source_name", "observed_at"]}


def history_table(tables: Snapshot, name: str, parts: list[dict] | None = None) -> DataFrame | None:
    """A history table, or some of its parts, read as last-write-wins per key (the newest load's sample)."""
    parts = tables.parts(name) if parts is None else parts
    rows = tables.rows(name, parts)
    if rows is None:
        return None
    key = HISTORY_KEYS[name]
    rows = rows.join(tables.spark.createDataFrame([(p["load"], p["number"]) for p in parts], "load string, number long"), "load")
    columns = [c for c in rows.columns if c not in ("load", "number")]
    rest = [c for c in columns if c not in key]
    newest = F.max_by(F.struct(*rest), F.col("number")).alias("r")
    return rows.groupBy(*key).agg(newest).select(*key, "r.*").select(*columns)
