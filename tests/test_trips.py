"""Trips, delays, bunched trains, service trend and anomalies against plain Python (made-up rows)."""

import statistics
from collections import defaultdict

import pytest
from oracles import multiset_diff, rows_of_spark
from test_service import TRACKS, folder, headways, naive, passes, place, seen

from railboard.plans import  service_views

__all__ = ["folder", "passes", "seen"]


def current_station(line, track, circuit_seq, own):
    """The circuit's own station, else the last one at or behind it; a blank code counts as a station behind."""
    if own:
        return own
    behind = [(seq, circuit, stop) for seq, circuit, stop in TRACKS[line, track] if seq <= circuit_seq and stop is not None]
    return max(behind)[2] if behind else None


@pytest.fixture(scope="module")
def trips(seen):
    """Lists of (time, station, sequence number), by train, line and track."""
    out = []
    for train, reports in seen.items():
        before = None
        for time, line, direction, circuit in reports:
            found = place(line, direction, circuit)
            if found is None:
                continue
            track, seq, own = found
            if before is None or before[:2] != (line, track) or (time - before[2]).total_seconds() > 600:
                out.append((train, line, track, []))
            out[-1][3].append((time, current_station(line, track, seq, own), seq))
            before = (line, track, time)
    return out


def test_trips(spark, folder, trips):
    expected = [
        (train, rows[0][0], rows[-1][0], line, track, rows[0][1], rows[-1][1], len(rows), (rows[-1][0] - rows[0][0]).total_seconds())
        for train, line, track, rows in trips
    ]
    assert max(len(rows) for *_, rows in trips) > 2
    assert multiset_diff(rows_of_spark(service_views.train_trips(spark, folder)), list(naive(expected))) == ([], [])


def test_a_gap_of_just_the_limit_does_not_split(spark, folder, seen):
    whole = service_views.train_trips(spark, folder, minutes=1e6).count()
    assert whole < service_views.train_trips(spark, folder).count() < service_views.train_trips(spark, folder, minutes=0).count()
    gaps = sorted({(b[0] - a[0]).total_seconds() for rows in seen.values() for a, b in zip(rows, rows[1:])})
    trip = service_views.train_trips(spark, folder, minutes=gaps[0] / 60).where("trip_seconds > 0").collect()
    assert all(r["trip_seconds"] == gaps[0] * (r["positions"] - 1) for r in trip)


def test_delay_hotspots(spark, folder, trips):
    visits = defaultdict(list)
    for _, line, track, rows in trips:
        begun = [row for row, before in zip(rows, [None, *rows]) if before is None or before[1] != row[1]]
        for now, after in zip(begun, begun[1:]):
            if now[1]:
                visits[line, track, now[1]].append((now[0], (after[0] - now[0]).total_seconds()))
    expected = {}
    for stop, rows in visits.items():
        usual = statistics.median(length for _, length in rows)
        hours = defaultdict(list)
        for time, length in rows:
            hours[time.replace(minute=0, second=0)].append(length)
        for hour, lengths in hours.items():
            expected[hour, *stop] = (len(lengths), statistics.median(lengths), usual, sum(max(x - usual, 0) for x in lengths))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in service_views.delay_hotspots(spark, folder).collect()}
    assert len(expected) > 5 and any(lost for *_, lost in expected.values()) and got == expected


@pytest.mark.parametrize("share", [0.25, 1.0])
def test_bunched_trains(spark, folder, passes, trips, share):
    usual = defaultdict(list)
    for stop, _, gap in headways(passes):
        usual[stop].append(gap)
    trip_of = {(train, time): rows[0][0] for train, _, _, rows in trips for time, *_ in rows}
    stops, bunched = defaultdict(list), defaultdict(list)
    for train, line, track, stop, _, time in passes:
        stops[line, track, stop].append((time, train))
    for stop, rows in stops.items():
        rows.sort()
        for (earlier, leader), (time, train) in zip(rows, rows[1:]):
            gap = (time - earlier).total_seconds()
            if leader != train and gap < share * statistics.median(usual[stop]):
                bunched[train, trip_of[train, time], leader, *stop[:2]].append((time, stop[2], gap))
    expected = [
        (*pair, min(r[0] for r in rows), max(r[0] for r in rows), len({r[1] for r in rows}), min(r[2] for r in rows))
        for pair, rows in bunched.items()
    ]
    got = rows_of_spark(service_views.train_bunching(spark, folder, share))
    assert expected and multiset_diff(got, list(naive(expected))) == ([], [])
