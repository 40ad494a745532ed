"""Arrival forecasts and exact medians against plain Python (made-up rows)."""

import random
import statistics
from collections import defaultdict

import pytest
from builders import LINES, STATIONS, LandingBuilder, at, record, routes
from oracles import multiset_diff, rows_of_spark
from test_service import TRACKS, folder, naive, seen
from test_trips import trips

from railboard.operators import forecast, service
from railboard.operators.medians import exact_medians
from railboard.operators.trips import with_trips
from railboard.plans import service_views
from railboard.plans.feeds import MessageFeed
from railboard.session import materialize

__all__ = ["folder", "seen", "trips"]


def test_next_station_and_arrival(spark, folder, trips):
    expected = []
    for train, line, track, rows in trips:
        for i, (time, _, seq) in enumerate(rows):
            ahead = [stop for stop in sorted(TRACKS[line, track], key=lambda s: s[:2]) if stop[0] > seq and stop[2]]
            if ahead:
                arrived = next((later for later, _, reached in rows[i + 1:] if reached >= ahead[0][0]), None)
                expected.append((train, time, ahead[0][2], arrived))
    feed = MessageFeed(spark, folder)
    positions = materialize(with_trips(service.train_positions(feed.events, feed.dims)), "trips")
    got = forecast.with_arrivals(positions, feed.dims.routes).select("train_id", "fetched_at", "next_station_code", "arrived_at")
    assert any(r[3] for r in expected) and multiset_diff(rows_of_spark(got), list(naive(expected))) == ([], [])


@pytest.fixture(scope="module")
def steady(spark, tmp_path_factory):
    """Trains that keep a pace of their own, 20 to 110 seconds a circuit, over three hours."""
    b = LandingBuilder()
    b.snapshot_message("stations", "s1", at(-100), STATIONS)
    b.snapshot_message("lines", "l1", at(-100), LINES)
    stops = {4: "HQ1", 9: "MX2", 15: "PT3", 20: "HQ1"}
    b.snapshot_message("standard_routes", "r1", at(-100), routes(("ZU", 1, [(s, 100 + s, stops.get(s)) for s in range(1, 21)])))
    for k in range(0, 10_800, 60):
        trains = [record(f"T{i}", 101 + (k // (20 + 10 * i)) % 20) for i in range(10)]
        b.position_poll_messages(f"p{k:05d}", at(k), trains)
    return b.write(spark, tmp_path_factory.mktemp("steady"))


def test_forecasts_beat_a_constant(spark, steady):
    rows = service_views.arrival_forecast(spark, steady).collect()
    assert {r["fetched_at"] for r in rows} == {at(k).replace(tzinfo=None) for k in range(7_200, 10_800, 60)}
    assert all(r["predicted_at"] >= r["fetched_at"] for r in rows)
    (accuracy,) = service_views.forecast_accuracy(spark, steady).collect()
    assert accuracy["forecasts"] == sum(r["arrived_at"] is not None for r in rows) > 300
    errors = [abs((r["predicted_at"] - r["arrived_at"]).total_seconds()) for r in rows if r["arrived_at"]]
    assert accuracy["mean_error_seconds"] == pytest.approx(statistics.fmean(errors))
    assert accuracy["mean_error_seconds"] < 0.75 * accuracy["constant_error_seconds"]


def test_a_forecast_ignores_what_other_trains_do_in_the_last_hour(spark, steady, tmp_path):
    messages = spark.read.parquet(f"{steady}/position_messages.parquet")
    kept = messages.where((messages.key == "T3") | (messages.broker_ts <= at(7_140)))
    kept.write.parquet(str(tmp_path / "position_messages.parquet"))
    spark.read.parquet(f"{steady}/reference_messages.parquet").write.parquet(str(tmp_path / "reference_messages.parquet"))
    one, all_trains = (
        {(r["train_id"], r["fetched_at"]): r["predicted_at"] for r in service_views.arrival_forecast(spark, f, as_of=at(10_740)).collect()}
        for f in (str(tmp_path), steady)
    )
    assert one == {key: time for key, time in all_trains.items() if key[0] == "T3"}


def test_nothing_learnt_yet(spark, steady):
    rows = service_views.arrival_forecast(spark, steady, as_of=at(3_000)).collect()
    assert rows and all(r["predicted_at"] is not None for r in rows)


def test_exact_medians(spark):
    rng, groups = random.Random(3), defaultdict(list)
    for key in ("a", "b", None, "c"):
        groups[key] = [rng.choice([rng.uniform(-3, 3), 2.5, 7.0, 1e6]) for _ in range(rng.choice([40, 41]))]
    groups["one"], groups["two"] = [5.25], [1.0, 9.5]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("empty", None)], "k string, v double")
    got = {r["k"]: r["m"] for r in exact_medians(df.where("k IS NOT NULL"), ["k"], "v", "m").collect()}
    assert got == {key: statistics.median(values) for key, values in groups.items() if key}
    (whole,) = exact_medians(df, [], "v", "m").collect()
    assert whole["m"] == statistics.median(v for _, v in rows if v is not None)
