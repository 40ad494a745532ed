"""Placing trains on the route network: circuit match and neighbouring stations.

Neighbours are computed once per route row (a window per line track), then
the route table is reduced to two lookups, both keyed so each train joins at
most one row:

* exact:    ``(line_code, track_num, circuit_id)`` -> lowest ``seq_num``
* fallback: ``(line_code, circuit_id)``            -> lowest ``(track_num, seq_num)``

Each train then needs only two left equi-joins against small tables, instead
of the per-train correlated lookups a row-at-a-time implementation would run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions.rules import blank_to_null
from railboard.operators.dimensions import route_neighbours

MATCH_FIELDS = ["track_num", "seq_num", "circuit_id", "station_code", "previous_station_code", "next_station_code"]


@dataclass(frozen=True)
class RouteLookups:
    exact: DataFrame
    fallback: DataFrame


def route_lookups(routes: DataFrame) -> RouteLookups:
    """Exact and fallback lookups, each carrying the matched row and its neighbours."""
    nb = route_neighbours(routes)
    exact = (
        nb.groupBy("line_code", "track_num", "circuit_id")
        .agg(F.min(F.struct("seq_num", "station_code", "previous_station_code", "next_station_code")).alias("m"))
        .select(
            F.col("line_code").alias("_x_line"),
            F.col("track_num").alias("_x_track"),
            F.col("circuit_id").alias("_x_circuit"),
            F.struct(
                F.lit("exact").alias("match_kind"),
                F.col("track_num"),
                F.col("m.seq_num"),
                F.col("circuit_id"),
                F.col("m.station_code"),
                F.col("m.previous_station_code"),
                F.col("m.next_station_code"),
            ).alias("_exact"),
        )
    )
    fallback = (
        nb.groupBy("line_code", "circuit_id")
        .agg(
            F.min(
                F.struct("track_num", "seq_num", "station_code", "previous_station_code", "next_station_code")
            ).alias("m")
        )
        .select(
            F.col("line_code").alias("_f_line"),
            F.col("circuit_id").alias("_f_circuit"),
            F.struct(
                F.lit("fallback").alias("match_kind"),
                F.col("m.track_num"),
                F.col("m.seq_num"),
                F.col("circuit_id"),
                F.col("m.station_code"),
                F.col("m.previous_station_code"),
                F.col("m.next_station_code"),
            ).alias("_fallback"),
        )
    )
    return RouteLookups(exact=exact, fallback=fallback)


def place_trains(positions: DataFrame, lookups: RouteLookups) -> DataFrame:
    """Add a ``match`` struct (kind, chosen route row, neighbours) to each position.

    No match when the line is NULL or ``""``, or the direction or circuit is
    NULL.  The fallback is tried only when the exact match misses, and never
    for a NULL direction.  The two candidate rows are chosen as whole structs,
    never field by field.
    """
    line = blank_to_null(F.col("line_code"))
    exact_cond = (
        (line == F.col("_x_line"))
        & (F.col("direction_num") == F.col("_x_track"))
        & (F.col("circuit_id") == F.col("_x_circuit"))
    )
    fallback_cond = (line == F.col("_f_line")) & (F.col("circuit_id") == F.col("_f_circuit"))
    joined = positions.join(lookups.exact, exact_cond, "left").join(lookups.fallback, fallback_cond, "left")
    match = F.coalesce(
        F.col("_exact"),
        F.when(F.col("direction_num").isNotNull(), F.col("_fallback")),
    )
    return joined.select(*positions.columns, match.alias("match"))


def match_columns() -> list[Column]:
    """The chosen route row as flat columns (all NULL without a match)."""
    m = F.col("match")
    return [
        m.getField("match_kind").alias("match_kind"),
        m.getField("track_num").alias("track_num"),
        m.getField("seq_num").alias("seq_num"),
        m.getField("circuit_id").alias("circuit_id"),
        m.getField("station_code").alias("station_code"),
    ]
