"""Serving queries over the gold tables: API routes and dashboard panels.

Each is a lazy function from a gold DataFrame to a DataFrame.  Orders put
NULLs last and compare strings by bytes; top-k reports use
``orderBy(...).limit(n)``, which Spark plans as a per-partition top-k followed
by one small merge (``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railboard.functions import rules
from railboard.functions.times import round_half_away, seconds_between
from railboard.operators.board import as_of_column
from railboard.operators.health import count_if

DEFAULT_HISTORY_LIMIT = 1000

BOARD_VIEW_COLUMNS = [
    "line_code",
    "train_number",
    "train_id",
    "current_location",
    "next_station_name",
    "origin_station_name",
    "destination_station_name",
    "direction_label",
    "car_count",
    "service_status",
    "seconds_at_location",
    "freshness_status",
    "last_seen_at",
]


def display_order(*columns: str) -> list[Column]:
    """Ascending, or descending for a name after a minus; NULLs last."""
    return [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_last(c) for c in columns]


BOARD_ORDER = ["line_code", "direction_num", "train_number", "train_id"]
LINE_ORDER = ["line_code", "line_name"]
FEED_ORDER = ["source_name"]
LINE_HISTORY_ORDER = ["-window_start", "line_code"]
FEED_HISTORY_ORDER = ["-observed_at", "source_name"]


def current_trains(board: DataFrame) -> DataFrame:
    """The whole board in display order: line, direction, train number, train id."""
    return board.orderBy(*display_order(*BOARD_ORDER))


def route_reliability(board: DataFrame) -> DataFrame:
    """Per (line code, name): trains, stale trains and newest report; name falls back to code."""
    named = board.select(
        "line_code",
        F.coalesce("line_name", "line_code").alias("line_name"),
        "freshness_status",
        "last_seen_at",
    )
    return (
        named.groupBy("line_code", "line_name")
        .agg(
            F.count(F.lit(1)).alias("active_trains"),
            count_if(F.col("freshness_status") == rules.STALE).alias("stale_trains"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .orderBy(*display_order(*LINE_ORDER))
    )


def feed_health_report(feed_health: DataFrame) -> DataFrame:
    return feed_health.orderBy(*display_order(*FEED_ORDER))


def recent_line_activity(history: DataFrame, n: int | None = DEFAULT_HISTORY_LIMIT) -> DataFrame:
    """Newest line history rows first; the first ``n`` (all when ``n`` is None)."""
    ordered = history.orderBy(*display_order(*LINE_HISTORY_ORDER))
    return ordered if n is None else ordered.limit(n)


def recent_feed_health(history: DataFrame, n: int | None = DEFAULT_HISTORY_LIMIT) -> DataFrame:
    """Newest feed history rows first; the first ``n`` (all when ``n`` is None)."""
    ordered = history.orderBy(*display_order(*FEED_HISTORY_ORDER))
    return ordered if n is None else ordered.limit(n)


def board_kpis(board: DataFrame) -> DataFrame:
    """Headline figures in one row; an empty board gives zeros."""
    stale = count_if(F.col("freshness_status") == rules.STALE)
    trains = F.count_distinct("train_id")
    service_line = F.when(F.col("line_code") != rules.UNASSIGNED_LINE, F.col("line_code"))
    return board.agg(
        trains.alias("active_trains"),
        stale.alias("stale_trains"),
        F.coalesce(F.try_divide(stale.cast("double"), trains), F.lit(0.0)).alias("stale_share"),
        F.count_distinct(service_line).alias("lines_active"),
        count_if(F.col("line_code") == rules.UNASSIGNED_LINE).alias("unassigned_trains"),
    )


def line_summary(board: DataFrame) -> DataFrame:
    """Per (line code, line name), NULL groups kept: trains, stale, newest report, stale share text."""
    grouped = board.groupBy("line_code", "line_name").agg(
        F.count_distinct("train_id").alias("active_trains"),
        count_if(F.col("freshness_status") == rules.STALE).alias("stale_trains"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return grouped.select(
        "line_code",
        "line_name",
        "active_trains",
        "stale_trains",
        "last_seen_at",
        rules.percent_text(F.col("stale_trains").cast("double"), F.col("active_trains").cast("double")).alias(
            "stale_pct"
        ),
    ).orderBy(F.asc_nulls_last("line_code"), F.asc_nulls_last("line_name"))


def line_options(board: DataFrame) -> DataFrame:
    """Distinct non-NULL line codes, ascending (byte order)."""
    return board.select("line_code").where(F.col("line_code").isNotNull()).distinct().orderBy("line_code")


def board_for_line(board: DataFrame, line: str | None = None) -> DataFrame:
    """Display columns of the board for one line, or all lines when ``line`` is None or ``All``."""
    rows = board if line in (None, "All") else board.where(F.col("line_code") == F.lit(line))
    label = F.coalesce(rules.direction_label(F.col("direction_num")), F.col("direction_label"))
    return rows.select(*[label.alias(c) if c == "direction_label" else F.col(c) for c in BOARD_VIEW_COLUMNS])


def line_activity_series(history: DataFrame) -> DataFrame:
    """Active and location-unavailable counts per line, in time order."""
    return history.select(
        "window_start", "line_code", "active_trains", "location_unavailable_trains"
    ).orderBy("window_start", "line_code")


def freshness_summary(board: DataFrame, as_of) -> DataFrame:
    """One row: board, fresh and stale counts, fresh-age percentiles and newest-row lag."""
    as_of_ts = as_of_column(as_of)
    age = seconds_between(as_of_ts, F.col("last_seen_at"))
    fresh_age = F.when(F.col("freshness_status") == rules.FRESH, age)
    p50 = F.percentile(fresh_age, F.lit(0.5))
    p95 = F.percentile(fresh_age, F.lit(0.95))
    newest_lag = seconds_between(as_of_ts, F.max("last_seen_at"))
    return board.agg(
        F.count(F.lit(1)).alias("board_rows"),
        count_if(F.col("freshness_status") == rules.FRESH).alias("fresh_rows"),
        count_if(F.col("freshness_status") == rules.STALE).alias("stale_rows"),
        F.coalesce(round_half_away(p50), F.lit(-1)).alias("p50_seconds"),
        F.coalesce(round_half_away(p95), F.lit(-1)).alias("p95_seconds"),
        F.coalesce(round_half_away(newest_lag), F.lit(-1)).alias("latest_lag_seconds"),
    )


def freshness_percentiles(board: DataFrame, as_of) -> DataFrame:
    """Interpolated P50 and P95 age of fresh rows in whole seconds; -1 when none."""
    return freshness_summary(board, as_of).select("p50_seconds", "p95_seconds")


def line_service_trend(history: DataFrame) -> DataFrame:
    """Per hour and line of the line history: how many trains reported freshly, how steadily, and their share.

    Each recorded minute weighs the same; minutes without a row don't count as zero.
    """
    fresh = F.col("active_trains") - F.col("stale_trains")
    return history.groupBy(F.date_trunc("hour", "window_start").alias("hour_start"), "line_code").agg(
        F.count("*").alias("minutes"),
        F.avg(fresh).alias("mean_fresh_trains"),
        F.var_pop(fresh).alias("fresh_trains_variance"),
        F.try_divide(F.sum(fresh), F.sum("active_trains")).alias("fresh_share"),
    )


def board_anomalies(board: DataFrame) -> DataFrame:
    """Trains of the board that are stale, lack a line or destination, or can't be located, with a flag for each."""
    flags = {
        "is_stale": F.col("freshness_status") == rules.STALE,
        "missing_line": F.col("line_code") == rules.UNASSIGNED_LINE,
        "missing_destination": rules.blank_to_null(F.col("destination_station_code")).isNull(),
        "location_unavailable": F.col("current_location") == rules.LOCATION_UNAVAILABLE,
    }
    rows = board.select("train_id", "train_number", "line_code", "last_seen_at", *[flag.alias(name) for name, flag in flags.items()])
    return rows.where(" OR ".join(flags))
