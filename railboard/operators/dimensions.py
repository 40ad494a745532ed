"""Reference dimensions: stations, lines and route circuits, plus element rejects.

Reference snapshots arrive either as direct polls or as snapshot messages.
Both are first brought to one shape, ``source_name, fetched_at,
ingestion_batch_id, response_status, body_text``, with a snapshot landed or
delivered twice kept once.  Stations and lines are folded over every snapshot
in time order (a code never disappears; its last occurrence wins, NULL fields
included).  Routes are replaced by the newest routes snapshot.

Reference data is small and its size is fixed by the network, not by the
position history, so these tables are the broadcast side of the board joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railboard.functions import jsonpath as J

SNAPSHOT_COLUMNS = ["source_name", "fetched_at", "ingestion_batch_id", "response_status", "body_text"]

# Stations array element fields: (output column, JSON key, kind), in table order.
STATION_FIELDS = [
    ("station_code", "Code", "string"),
    ("station_name", "Name", "string"),
    ("lat", "Lat", "double"),
    ("lon", "Lon", "double"),
    ("line_code_1", "LineCode1", "string"),
    ("line_code_2", "LineCode2", "string"),
    ("line_code_3", "LineCode3", "string"),
    ("line_code_4", "LineCode4", "string"),
    ("station_together_1", "StationTogether1", "string"),
    ("station_together_2", "StationTogether2", "string"),
]

# Lines array element fields, in table order.
LINE_FIELDS = [
    ("line_code", "LineCode", "string"),
    ("display_name", "DisplayName", "string"),
    ("start_station_code", "StartStationCode", "string"),
    ("end_station_code", "EndStationCode", "string"),
    ("internal_destination_1", "InternalDestination1", "string"),
    ("internal_destination_2", "InternalDestination2", "string"),
]

STATION_COLUMNS = [name for name, _, _ in STATION_FIELDS] + ["source_batch_id"]
LINE_COLUMNS = [name for name, _, _ in LINE_FIELDS] + ["source_batch_id"]
ROUTE_KEY = ["line_code", "track_num", "seq_num", "circuit_id"]
ROUTE_COLUMNS = ROUTE_KEY + ["station_code", "source_batch_id"]
REJECT_COLUMNS = ["source_name", "ingestion_batch_id", "element_index", "element"]


@dataclass(frozen=True)
class Dimensions:
    """The three reference tables a board is built against."""

    stations: DataFrame
    lines: DataFrame
    routes: DataFrame


def snapshots_from_polls(reference_polls: DataFrame) -> DataFrame:
    """Reference polls in snapshot shape (body is the payload text)."""
    return reference_polls.select(
        "source_name",
        "fetched_at",
        "ingestion_batch_id",
        "response_status",
        F.col("payload").alias("body_text"),
    )


def snapshots_from_messages(decoded_snapshots: DataFrame) -> DataFrame:
    """Decoded snapshot messages in snapshot shape."""
    return decoded_snapshots.select(
        "source_name",
        "fetched_at",
        "ingestion_batch_id",
        "response_status",
        F.col("response_body").alias("body_text"),
    )


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per ``(source_name, ingestion_batch_id)``: copies and redeliveries count once."""
    first = F.min(F.struct("fetched_at", "response_status", "body_text")).alias("s")
    return snapshots.groupBy("source_name", "ingestion_batch_id").agg(first).select(
        "source_name", "s.fetched_at", "ingestion_batch_id", "s.response_status", "s.body_text"
    )


def _field(v: Column, key: str, kind: str) -> Column:
    if kind == "double":
        return J.double_field(v, key)
    if kind == "int":
        return J.int_field(v, key)
    return J.text_field(v, key)


def _elements(snapshots: DataFrame, source: str, array_key: str, fields) -> DataFrame:
    """Exploded array elements of one source's snapshots, with their typed fields."""
    exploded = snapshots.where(F.col("source_name") == source).select(
        "source_name",
        "fetched_at",
        "ingestion_batch_id",
        F.posexplode(J.array_field(J.parse("body_text"), array_key)).alias("element_index", "_e"),
    )
    return exploded.select(
        "source_name",
        "fetched_at",
        "ingestion_batch_id",
        "element_index",
        J.canonical_text(F.col("_e")).alias("element"),
        *[_field(F.col("_e"), key, kind).alias(name) for name, key, kind in fields],
    )


def station_elements(snapshots: DataFrame) -> DataFrame:
    return _elements(snapshots, "stations", "Stations", STATION_FIELDS)


def line_elements(snapshots: DataFrame) -> DataFrame:
    return _elements(snapshots, "lines", "Lines", LINE_FIELDS)


# Order of an element across snapshots: the snapshot's fetch time and batch
# id, then the element's place in its array.  Stored with each dimension row
# so later loads can be folded in regardless of micro-batch boundaries.
STATE_ORDER = ["applied_fetched_at", "source_batch_id", "applied_element_index"]


def _state_rows(elements: DataFrame, fields) -> DataFrame:
    names = [name for name, _, _ in fields]
    return elements.select(
        *names,
        F.col("ingestion_batch_id").alias("source_batch_id"),
        F.col("fetched_at").alias("applied_fetched_at"),
        F.col("element_index").alias("applied_element_index"),
    )


def _fold_state(rows: DataFrame, key: str, fields) -> DataFrame:
    """Upsert fold: per key, the row of its last occurrence in snapshot order."""
    names = [name for name, _, _ in fields]
    keep = [n for n in names if n != key] + STATE_ORDER
    newest = F.max_by(F.struct(*keep), F.struct(*STATE_ORDER)).alias("r")
    return rows.groupBy(key).agg(newest).select(
        *[F.col(key) if n == key else F.col(f"r.{n}").alias(n) for n in names],
        *[F.col(f"r.{c}").alias(c) for c in STATE_ORDER],
    )


def station_state(snapshots: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Station rows with their fold order, after applying ``snapshots`` on top of ``previous``."""
    elems = station_elements(distinct_snapshots(snapshots))
    kept = elems.where(F.col("station_code").isNotNull() & F.col("station_name").isNotNull())
    rows = _state_rows(kept, STATION_FIELDS)
    if previous is not None:
        rows = rows.unionByName(previous.select(*rows.columns))
    return _fold_state(rows, "station_code", STATION_FIELDS)


def line_state(snapshots: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Line rows with their fold order, after applying ``snapshots`` on top of ``previous``."""
    elems = line_elements(distinct_snapshots(snapshots))
    rows = _state_rows(elems.where(F.col("line_code").isNotNull()), LINE_FIELDS)
    if previous is not None:
        rows = rows.unionByName(previous.select(*rows.columns))
    return _fold_state(rows, "line_code", LINE_FIELDS)


def station_dimension(snapshots: DataFrame) -> DataFrame:
    """Stations table after folding every stations snapshot, oldest first."""
    return station_state(snapshots).select(*STATION_COLUMNS)


def line_dimension(snapshots: DataFrame) -> DataFrame:
    """Lines table after folding every lines snapshot, oldest first."""
    return line_state(snapshots).select(*LINE_COLUMNS)


def latest_snapshot_per_source(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot of each source by ``(fetched_at, ingestion_batch_id)``."""
    order = F.struct("fetched_at", "ingestion_batch_id")
    row = F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "source_name"])
    return (
        snapshots.groupBy("source_name")
        .agg(F.max_by(row, order).alias("r"))
        .select("source_name", "r.*")
    )


def circuit_elements(snapshots: DataFrame) -> DataFrame:
    """Circuits of routes snapshots, flattened routes-then-circuits with a running index."""
    body = J.parse("body_text")

    def circuits_of(route: Column) -> Column:
        circuits = F.coalesce(
            J.array_field(route, "TrackCircuits"), F.array().cast("array<variant>")
        )
        return F.transform(
            circuits,
            lambda c: F.struct(
                J.text_field(route, "LineCode").alias("line_code"),
                J.int_field(route, "TrackNum").alias("track_num"),
                J.int_field(c, "SeqNum").alias("seq_num"),
                J.int_field(c, "CircuitId").alias("circuit_id"),
                J.text_field(c, "StationCode").alias("station_code"),
                J.canonical_text(c).alias("element"),
            ),
        )

    routes = F.coalesce(J.array_field(body, "StandardRoutes"), F.array().cast("array<variant>"))
    flat = F.flatten(F.transform(routes, circuits_of))
    return (
        snapshots.where(F.col("source_name") == "standard_routes")
        .select(
            "source_name",
            "fetched_at",
            "ingestion_batch_id",
            F.posexplode(flat).alias("element_index", "_c"),
        )
        .select("source_name", "fetched_at", "ingestion_batch_id", "element_index", "_c.*")
    )


def _route_key_present() -> Column:
    return F.col("line_code").isNotNull() & F.col("track_num").isNotNull() & F.col(
        "seq_num"
    ).isNotNull() & F.col("circuit_id").isNotNull()


def route_circuits(snapshots: DataFrame) -> DataFrame:
    """Route table replaced by the newest routes snapshot, whatever its status.

    An empty or error body yields an empty table; with no routes snapshot at
    all the table is empty too.  A repeated key keeps its last array entry.
    """
    routes_only = distinct_snapshots(snapshots).where(F.col("source_name") == "standard_routes")
    newest = latest_snapshot_per_source(routes_only)
    circuits = circuit_elements(newest).where(_route_key_present())
    last = F.max(F.struct("element_index", "station_code", "ingestion_batch_id")).alias("r")
    return circuits.groupBy(*ROUTE_KEY).agg(last).select(
        *ROUTE_KEY, F.col("r.station_code"), F.col("r.ingestion_batch_id").alias("source_batch_id")
    )


def reference_rejects(snapshots: DataFrame) -> DataFrame:
    """Snapshot elements left out of the dimensions because a key field is NULL."""
    snaps = distinct_snapshots(snapshots)
    stations = station_elements(snaps).where(
        F.col("station_code").isNull() | F.col("station_name").isNull()
    )
    lines = line_elements(snaps).where(F.col("line_code").isNull())
    circuits = circuit_elements(snaps).where(~_route_key_present())
    return (
        stations.select(*REJECT_COLUMNS)
        .unionByName(lines.select(*REJECT_COLUMNS))
        .unionByName(circuits.select(*REJECT_COLUMNS))
    )


def build_dimensions(snapshots: DataFrame) -> Dimensions:
    """Stations, lines and routes from one set of reference snapshots."""
    return Dimensions(
        stations=station_dimension(snapshots),
        lines=line_dimension(snapshots),
        routes=route_circuits(snapshots),
    )


def route_neighbours(routes: DataFrame) -> DataFrame:
    """Each route row with the station at or behind it and the first strictly ahead.

    Station rows are rows with a non-NULL station code on the same
    ``(line_code, track_num)``; ``""`` counts as a station.  Ties on
    ``seq_num`` are broken by circuit id: highest behind, lowest ahead.  The
    frames are range frames over ``seq_num``, so circuits sharing a sequence
    number see each other.  Each window partition is one track of one line.
    """
    stop = F.when(
        F.col("station_code").isNotNull(), F.struct("seq_num", "circuit_id", "station_code")
    )
    track = Window.partitionBy("line_code", "track_num").orderBy("seq_num")
    behind = track.rangeBetween(Window.unboundedPreceding, 0)
    ahead = track.rangeBetween(1, Window.unboundedFollowing)
    return routes.select(
        *ROUTE_KEY,
        "station_code",
        F.max(stop).over(behind).getField("station_code").alias("previous_station_code"),
        F.min(stop).over(ahead).getField("station_code").alias("next_station_code"),
    )
