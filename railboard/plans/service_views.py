"""Service over time from the landed messages: passes, headways, trips, delays, silent trains, complete polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railboard.operators import forecast, service, trips
from railboard.operators.board import max_instant_micros
from railboard.plans.feeds import MessageFeed
from railboard.session import materialize


def _positions(feed: MessageFeed) -> DataFrame:
    # Each message is decoded once, though successive reports are compared in two steps.
    return service.train_positions(feed.decode_once().events, feed.dims)


def _passes(feed: MessageFeed) -> DataFrame:
    return service.station_passes(_positions(feed), feed.dims)


def _trip_positions(positions: DataFrame, minutes: float = trips.SPLIT_AFTER_MINUTES) -> DataFrame:
    return trips.with_trips(materialize(positions, "places"), minutes)


def station_passes(spark: SparkSession, folder: str) -> DataFrame:
    """The station log that the feed lacks: when each train passed each station."""
    return _passes(MessageFeed(spark, folder))


def headway_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per line and minute, the median gap between trains at the same station and track."""
    return service.headway_by_line(materialize(station_passes(spark, folder), "passes"))


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and track of each line: trains, newest pass and regularity, unserved stations included."""
    feed = MessageFeed(spark, folder)
    return service.station_coverage(materialize(_passes(feed), "passes"), feed.dims)


def stale_train_dwell(spark: SparkSession, folder: str, minutes: float = 10, as_of=None) -> DataFrame:
    """Trains that stayed stale for more than ``minutes``, to spot dead transponders."""
    feed = MessageFeed(spark, folder).decode_once()
    if as_of is None:
        as_of = max_instant_micros(feed.decoded, "fetched_at")
    return service.stale_spells(feed.events, as_of, minutes)


def poll_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per published poll, whether all of its records arrived, and how long that took."""
    return service.poll_completeness(MessageFeed(spark, folder).decoded)


def train_trips(spark: SparkSession, folder: str, minutes: float = trips.SPLIT_AFTER_MINUTES) -> DataFrame:
    """Each run of a train along one track, with its ends and running time; more than ``minutes`` of silence end it."""
    return trips.train_trips(_trip_positions(_positions(MessageFeed(spark, folder)), minutes))


def delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Where and in which hour trains lose time against the usual running time of the stretch."""
    positions = _trip_positions(_positions(MessageFeed(spark, folder)))
    return trips.delay_hotspots(materialize(trips.station_visits(positions), "visits"))


def train_bunching(spark: SparkSession, folder: str, share: float = trips.BUNCHED_BELOW) -> DataFrame:
    """Pairs of trains that run far closer together than usual: over which stations, and for how long."""
    feed = MessageFeed(spark, folder)
    positions = materialize(_positions(feed), "places")
    passes = materialize(service.station_passes(positions, feed.dims), "passes")
    headways = service.with_headways(passes).where("headway_seconds IS NOT NULL")
    return trips.train_bunching(materialize(headways, "headways"), trips.with_trips(positions), share)


def _arrivals(spark: SparkSession, folder: str, as_of) -> tuple[DataFrame, object]:
    feed = MessageFeed(spark, folder)
    positions = materialize(_trip_positions(_positions(feed)), "trips")
    if as_of is None:
        as_of = max_instant_micros(feed.decoded, "fetched_at")
    return materialize(forecast.with_arrivals(positions, feed.dims.routes), "arrivals"), as_of


def arrival_forecast(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """When each train of the last hour would reach its next station, as forecast from earlier hours, and when it did."""
    return forecast.arrival_forecast(*_arrivals(spark, folder, as_of))


def forecast_accuracy(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """How far off the forecasts of the last hour were, beside one constant running time."""
    return forecast.forecast_accuracy(*_arrivals(spark, folder, as_of))
