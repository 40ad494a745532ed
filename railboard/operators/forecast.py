"""When trains will reach their next station, learnt from past running times.

A track has a usual pace, the median time from one circuit to the next. A train that has been under way for a while
shows its own pace, which counts the more the further it has come since it last set out or turned back. The forecast
is that pace times the number of circuits to the next station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railboard.operators.asof import asof_backward, with_running_max
from railboard.operators.board import as_of_column
from railboard.operators.medians import exact_medians
from railboard.operators.service import seconds_apart, track_stations

TRACK = ["line_code", "track_num"]
HELD_OUT_SECONDS = 3600
# The usual pace weighs as much as this many circuits of the train's own trip.
USUAL_WEIGHT = 2
# Seconds a circuit, as long as no train has reached any station.
FIRST_GUESS = 40.0


def next_stations(routes: DataFrame) -> DataFrame:
    """For each place on a track, the first station strictly ahead."""
    stop = F.when(F.col("station_code") != "", F.struct("seq_num", "circuit_id", "station_code"))
    ahead = Window.partitionBy(*TRACK).orderBy("seq_num").rangeBetween(1, Window.unboundedFollowing)
    places = routes.select(*TRACK, "seq_num", F.min(stop).over(ahead).alias("_next")).distinct().where(F.col("_next").isNotNull())
    return places.select(*TRACK, "seq_num", F.col("_next.seq_num").alias("next_seq_num"), F.col("_next.station_code").alias("next_station_code"))


def _backwards(time: Column) -> Column:
    return F.timestamp_micros(-F.unix_micros(time))


def with_arrivals(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Positions with a station ahead, and ``arrived_at``: when the train first got that far, NULL if its trip ended before.

    ``leg`` tells when and where the train last set out or turned back. ``positions`` are those of trips, stored, as
    they are read several times.
    """
    turned = F.col("previous_seq_num").isNull() | (F.col("seq_num") < F.col("previous_seq_num"))
    leg = F.struct(F.col("fetched_at").alias("started_at"), F.col("seq_num").alias("seq_num"))
    legs = with_running_max(positions.withColumn("leg", F.when(turned, leg)), ["train_id"], "fetched_at", "leg")
    ahead = legs.join(next_stations(routes), [*TRACK, "seq_num"])
    trip = ["train_id", "trip_started_at", "next_seq_num"]
    stops = track_stations(routes).groupBy(*TRACK).agg(F.collect_set("seq_num").alias("_stops"))
    reached = F.filter("_stops", lambda at: (at > F.col("previous_seq_num")) & (at <= F.col("seq_num")))
    arrivals = positions.where(F.col("seq_num") > F.col("previous_seq_num")).join(stops, TRACK).select(
        "train_id", "trip_started_at", F.explode(reached).alias("next_seq_num"), F.col("fetched_at").alias("arrived_at")
    )
    # The first arrival after a position is the last one before it when time runs backwards.
    found = asof_backward(
        ahead.select(*trip, _backwards(F.col("fetched_at")).alias("_time")),
        arrivals.withColumn("_time", _backwards(F.col("arrived_at"))),
        trip,
        "_time",
        "_time",
        "arrived_at",
    )
    return ahead.join(found.select("train_id", _backwards(F.col("_time")).alias("fetched_at"), "arrived_at"), ["train_id", "fetched_at"])


def _split(rows: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """What was known an hour before ``as_of``, with ``seconds`` to the next station, and the positions since."""
    hour = as_of_column(as_of) - F.make_dt_interval(secs=F.lit(HELD_OUT_SECONDS))
    known = rows.where(F.col("arrived_at") <= hour).withColumn("seconds", seconds_apart(F.col("arrived_at"), F.col("fetched_at")))
    return known, rows.where(F.col("fetched_at") > hour)


def arrival_forecast(rows: DataFrame, as_of) -> DataFrame:
    """Forecasts for the positions of the last hour before ``as_of``, from positions with arrivals.

    Paces are learnt from what was known before that hour. Of the hour itself, a forecast sees only how far the
    train itself has come.
    """
    known, held_out = _split(rows, as_of)
    circuits = F.col("next_seq_num") - F.col("seq_num")
    paces = exact_medians(known.withColumn("pace", F.col("seconds") / circuits), TRACK, "pace", "_usual")
    usual = F.coalesce("_usual", F.lit(FIRST_GUESS))
    come = F.col("seq_num") - F.col("leg.seq_num")
    under_way = seconds_apart(F.col("fetched_at"), F.col("leg.started_at"))
    pace = (under_way + USUAL_WEIGHT * usual) / (come + USUAL_WEIGHT)
    predicted = F.timestamp_micros(F.unix_micros("fetched_at") + F.round(pace * circuits * 1_000_000).cast("bigint"))
    return held_out.join(paces, TRACK, "left").select(
        "train_id", "fetched_at", "next_station_code", predicted.alias("predicted_at"), "arrived_at"
    )


def forecast_accuracy(rows: DataFrame, as_of) -> DataFrame:
    """One row: the mean absolute error of the forecasts in seconds, beside that of one constant running time.

    The constant is the median time to the next station before the held-out hour.
    """
    known, _ = _split(rows, as_of)
    constant = exact_medians(known, [], "seconds", "seconds").first()
    took = seconds_apart(F.col("arrived_at"), F.col("fetched_at"))
    error = F.abs(seconds_apart(F.col("predicted_at"), F.col("arrived_at")))
    return arrival_forecast(rows, as_of).where(F.col("arrived_at").isNotNull()).agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("mean_error_seconds"),
        F.avg(F.abs(took - F.lit(constant["seconds"] if constant else None))).alias("constant_error_seconds"),
    )
