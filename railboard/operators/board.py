"""The current train board: one enriched row per train.

Input is the latest valid event per train (``events.latest_positions``) and
the reference dimensions.  Everything after ``latest_positions`` works on one
row per train, and every lookup is a left equi-join against a reference table,
which Spark broadcasts if it finds it small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import rules
from railboard.functions.rules import blank_to_null
from railboard.operators.dimensions import Dimensions
from railboard.operators.placement import place_trains, route_lookups

BOARD_COLUMNS = [
    "train_id",
    "train_number",
    "line_code",
    "line_name",
    "current_location",
    "current_station_code",
    "current_station_name",
    "next_station_code",
    "next_station_name",
    "origin_station_code",
    "origin_station_name",
    "destination_station_code",
    "destination_station_name",
    "direction_num",
    "direction_label",
    "car_count",
    "service_status",
    "seconds_at_location",
    "last_seen_at",
    "refreshed_at",
    "freshness_status",
]


def as_of_column(as_of) -> Column:
    """A TIMESTAMP literal from epoch microseconds, a datetime (naive = UTC) or a Column."""
    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        return F.lit(None).cast("timestamp")
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        as_of = (as_of - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(int(as_of)))


def max_instant_micros(df: DataFrame, column: str) -> int | None:
    """The greatest instant of ``column`` as epoch microseconds (one scalar to the driver)."""
    return df.agg(F.unix_micros(F.max(column)).alias("m")).first()["m"]


def enriched_positions(latest: DataFrame, dims: Dimensions) -> DataFrame:
    """Latest positions with route match, line row, station codes and names.

    Helper columns keep their own names so partial views (circuit match,
    enrichment columns) can be selected from the same plan as the board.
    """
    stations = dims.stations.select("station_code", "station_name")
    lines = dims.lines.select(
        F.col("line_code").alias("_l_code"),
        F.col("display_name").alias("_l_name"),
        F.col("start_station_code").alias("_l_start"),
        F.col("end_station_code").alias("_l_end"),
    )

    placed = place_trains(latest, route_lookups(dims.routes))
    m = F.col("match")
    matched_station = blank_to_null(m.getField("station_code"))
    with_codes = placed.select(
        "*",
        F.when(m.isNotNull(), F.coalesce(matched_station, m.getField("previous_station_code"))).alias(
            "current_station_code"
        ),
        m.getField("next_station_code").alias("next_station_code"),
    )

    with_line = with_codes.join(lines, blank_to_null(F.col("line_code")) == F.col("_l_code"), "left")
    line_found = F.col("_l_code").isNotNull()
    dest = F.col("destination_station_code")
    origin = (
        F.when(~line_found, F.lit(None).cast("string"))
        .when(dest.eqNullSafe(F.col("_l_start")), F.col("_l_end"))
        .when(dest.eqNullSafe(F.col("_l_end")), F.col("_l_start"))
    )
    with_origin = with_line.select(
        "*",
        F.coalesce(blank_to_null(F.col("line_code")), F.lit(rules.UNASSIGNED_LINE)).alias("board_line_code"),
        F.when(line_found & F.col("_l_name").isNotNull(), F.col("_l_name"))
        .otherwise(F.lit(rules.UNASSIGNED_LINE_NAME))
        .alias("line_name"),
        origin.alias("origin_station_code"),
    )

    # The four name lookups join the same station relation under different
    # aliases, so Spark builds and broadcasts it once and reuses the exchange.
    out = with_origin
    for role in ("current", "next", "origin", "destination"):
        names = stations.alias(role)
        out = out.join(
            names, blank_to_null(out[f"{role}_station_code"]) == F.col(f"{role}.station_code"), "left"
        ).select(*out.columns, F.col(f"{role}.station_name").alias(f"{role}_station_name"))
    return out


def location_text() -> Column:
    """``At X``, ``Between X and Y``, ``Approaching Y`` or ``Location unavailable``."""
    m = F.col("match")
    at_station = blank_to_null(m.getField("station_code")).isNotNull()
    cur = F.col("current_station_name")
    nxt = F.col("next_station_name")
    return (
        F.when(m.isNull(), F.lit(rules.LOCATION_UNAVAILABLE))
        .when(at_station & cur.isNotNull(), F.concat(F.lit("At "), cur))
        .when(cur.isNotNull() & nxt.isNotNull(), F.concat(F.lit("Between "), cur, F.lit(" and "), nxt))
        .when(nxt.isNotNull(), F.concat(F.lit("Approaching "), nxt))
        .otherwise(F.lit(rules.LOCATION_UNAVAILABLE))
    )


def board_from_enriched(
    enriched: DataFrame, as_of, stale_after_seconds: float, extra: list[str] | None = None
) -> DataFrame:
    """Project enriched positions to the 21 board columns (plus ``extra`` pass-through columns)."""
    as_of_ts = as_of_column(as_of)
    return enriched.select(
        *(extra or []),
        F.col("train_id"),
        F.col("train_number"),
        F.col("board_line_code").alias("line_code"),
        F.col("line_name"),
        location_text().alias("current_location"),
        F.col("current_station_code"),
        F.col("current_station_name"),
        F.col("next_station_code"),
        F.col("next_station_name"),
        F.col("origin_station_code"),
        F.col("origin_station_name"),
        F.col("destination_station_code"),
        F.col("destination_station_name"),
        F.col("direction_num"),
        rules.direction_label(F.col("direction_num")).alias("direction_label"),
        F.col("car_count"),
        F.col("service_type").alias("service_status"),
        F.col("seconds_at_location"),
        F.col("fetched_at").alias("last_seen_at"),
        as_of_ts.alias("refreshed_at"),
        rules.freshness_status(as_of_ts, F.col("fetched_at"), stale_after_seconds).alias("freshness_status"),
    )


def build_board(
    latest: DataFrame,
    dims: Dimensions,
    as_of,
    stale_after_seconds: float = rules.STALE_AFTER_SECONDS,
) -> DataFrame:
    """The train board from latest positions, dimensions and a reference time."""
    return board_from_enriched(enriched_positions(latest, dims), as_of, stale_after_seconds)
