"""Passes, headways, coverage, silent trains and complete polls against brute-force versions (made-up rows)."""

import random
import statistics
from collections import defaultdict

import pytest
from builders import LINES, STATIONS, LandingBuilder, at, record, routes
from oracles import multiset_diff, rows_of_spark

from railboard.plans import service_views, silver_views

# Two tracks that share circuits; a blank and an unknown station; two circuits with one sequence number.
TRACKS = {
    ("ZU", 1): [(1, 101, "HQ1"), (2, 102, None), (3, 103, "MX2"), (3, 104, "PT3"), (5, 105, ""), (6, 106, "HQ1"), (8, 108, "XX9")],
    ("ZU", 2): [(1, 201, "MX2"), (2, 102, "PT3"), (4, 204, None)],
}
NAMES = {"HQ1": "Harbour Quay", "MX2": "Maxwell Cross", "PT3": "Pottery Hill"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, b = random.Random(11), LandingBuilder()
    b.snapshot_message("stations", "s1", at(-100), STATIONS)
    b.snapshot_message("lines", "l1", at(-100), LINES)
    b.snapshot_message("standard_routes", "r1", at(-100), routes(*[(line, track, rows) for (line, track), rows in TRACKS.items()]))
    circuits = [101, 102, 103, 104, 105, 106, 108, 201, 204, 999, None]
    # Polls up to hours apart, so that a train's last place is carried over empty hours.
    seconds = sorted(rng.sample(range(0, 20_000, 10), 70))
    polls = [(f"p{k:02d}", at(t), [record(f"T{i}", rng.choice(circuits), direction=rng.choice([1, 1, 2, 0, None]), line=rng.choice(["ZU", "ZU", "ZU", "", None, "XX"])) for i in range(4) if rng.random() < 0.6]) for k, t in enumerate(seconds)]
    polls.append(("p99", at(seconds[5]), [record("T1", 103), record("T1", 101, cars=6)]))
    rng.shuffle(polls)  # late messages
    for name, fetched, records in polls:
        b.position_poll_messages(name, fetched, records)
    b.position_messages += rng.sample(b.position_messages, 20)  # redeliveries
    return b.write(spark, tmp_path_factory.mktemp("service"))


@pytest.fixture(scope="module")
def seen(spark, folder):
    """Each train's valid reports in order, one for each fetch time: (time, line, direction, circuit)."""
    best = {}
    for e in silver_views.message_events(spark, folder).where("is_valid").collect():
        key, rank = (e["train_id"], e["fetched_at"]), (e["ingestion_batch_id"], e["record_index"])
        if key not in best or best[key][0] < rank:
            best[key] = (rank, (e["line_code"], e["direction_num"], e["circuit_id"]))
    trains = defaultdict(list)
    for (train, time), (_, report) in sorted(best.items()):
        trains[train].append((time, *report))
    return trains


def place(line, direction, circuit):
    rows = [(track, seq, stop) for (code, track), track_rows in TRACKS.items() if code == line for seq, c, stop in track_rows if c == circuit]
    if direction is None or not rows:
        return None
    exact = [r for r in rows if r[0] == direction]
    return min(exact or rows, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def passes(seen):
    out = set()
    for train, reports in seen.items():
        before = None
        for time, line, direction, circuit in reports:
            found = place(line, direction, circuit)
            if found is None:
                continue
            track, seq, stop = found
            if before and before[:2] == (line, track):
                low, high = (before[2] + 1, seq) if seq > before[2] else (seq, before[2] - 1)
                stops = [s for at_seq, _, s in TRACKS[line, track] if low <= at_seq <= high]
            else:
                stops = [stop]
            out |= {(train, line, track, s, NAMES.get(s), time) for s in stops if s}
            before = (line, track, seq)
    return out


def naive(rows):
    return {tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") else x for x in r) for r in rows}


def headways(passes):
    stops = defaultdict(list)
    for train, line, track, stop, _, time in passes:
        stops[line, track, stop].append((time, train))
    for stop, rows in stops.items():
        rows.sort()
        for before, now in zip(rows, rows[1:]):
            if before[1] != now[1]:
                yield stop, now[0], (now[0] - before[0]).total_seconds()


def test_station_passes(spark, folder, passes):
    got = rows_of_spark(service_views.station_passes(spark, folder))
    assert len(passes) > 60 and multiset_diff(got, list(naive(passes))) == ([], [])


def test_headways(spark, folder, passes):
    minutes = defaultdict(list)
    for (line, _, _), time, gap in headways(passes):
        minutes[time.replace(second=0, tzinfo=None), line].append(gap)
    expected = [(minute, line, len(gaps), statistics.median(gaps)) for (minute, line), gaps in minutes.items()]
    assert expected and multiset_diff(rows_of_spark(service_views.headway_by_line(spark, folder)), expected) == ([], [])


def test_station_coverage(spark, folder, passes):
    gaps = defaultdict(list)
    for stop, _, gap in headways(passes):
        gaps[stop].append(gap)
    got = {(r["line_code"], r["track_num"], r["station_code"]): r for r in service_views.station_coverage(spark, folder).collect()}
    assert set(got) == {(line, track, s) for (line, track), rows in TRACKS.items() for _, _, s in rows if s}
    for stop, r in got.items():
        own = [p for p in passes if (p[1], p[2], p[3]) == stop]
        assert (r["station_name"], r["passes"], r["trains"]) == (NAMES.get(stop[2]), len(own), len({p[0] for p in own}))
        assert r["last_passed_at"] == max((p[5] for p in own), default=None)
        figures = [f(gaps[stop]) if gaps[stop] else None for f in (statistics.fmean, statistics.pvariance, max)]
        assert [r["mean_headway_seconds"], r["headway_variance"], r["longest_headway_seconds"]] == pytest.approx(figures)


def test_silent_trains(spark, folder, seen):
    as_of = max(r[0] for reports in seen.values() for r in reports)
    expected = []
    for train, reports in seen.items():
        for now, after in zip(reports, [*reports[1:], None]):
            stale = ((after[0] if after else as_of) - now[0]).total_seconds() - 45
            if stale > 600:
                expected.append((now[1] or "UNASSIGNED", train, now[0], after[0] if after else None, stale))
    got = rows_of_spark(service_views.stale_train_dwell(spark, folder, as_of=as_of))
    assert len(expected) > 10 and multiset_diff(got, [tuple(r) for r in expected]) == ([], [])


def test_complete_polls(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll_messages("whole", at(0), [record("T1", 101), record("T2", 102)])
    b.position_poll_messages("lossy", at(10), [record("T1", 101), record("T2", 102), record("T3", 103)])
    rows = b.position_messages
    topic, part, offset, arrived, key, value = rows[1]
    rows[1] = (topic, part, offset, at(600), key, value)
    rows.append((topic, part, 90, at(900), key, value))  # delivered again later
    rows[3] = (*rows[3][:5], rows[3][5][:-9])  # cut off, so it can't be decoded
    got = {r["ingestion_batch_id"]: tuple(r)[2:] for r in service_views.poll_completeness(spark, b.write(spark, tmp_path)).collect()}
    assert got == {"whole": (2, 2, 0, 600.0), "lossy": (3, 2, 1, 0.0)}
