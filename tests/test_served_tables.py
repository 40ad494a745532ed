"""Served tables, their reports and the API's answers against values counted in plain Python (made-up rows)."""

import json
from collections import Counter

import pytest
from builders import LINES, STATIONS, LandingBuilder, at, record, routes

from railboard.plans import api, poll_views
from railboard.streaming.jobs import live_line_history


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    b = LandingBuilder()
    b.reference_everywhere("stations", "s1", at(-100), STATIONS)
    b.reference_everywhere("lines", "l1", at(-100), LINES)
    b.reference_everywhere("standard_routes", "r1", at(-90), routes(("ZU", 1, [(1, 101, "HQ1"), (3, 103, "MX2")])))
    b.position_poll_messages("p1", at(10), [record("T1", 101), record("T2", 103, line=None), record(None, 103)])
    b.position_poll_messages("p2", at(70), [record("T1", 103, service="NoPassengers")], status=500)
    b.position_poll("d1", at(10), {"TrainPositions": [record("T1", 101), record("T2", 103)]})
    b.position_poll("d2", at(20), {"statusCode": 503}, status=503)
    return b.write(spark, tmp_path_factory.mktemp("served"))


def utc(text):
    return text.replace("Z", "+00:00")


def test_every_route_is_answered_from_one_commit(spark, folder, tmp_path):
    root = str(tmp_path / "warehouse")
    tables = api.store_served_tables(spark, folder, root)
    answers = api.responses(tables)
    assert all("warehouse" in path for path in answers.inputFiles())
    got = {}
    for r in sorted(answers.collect(), key=lambda r: (r["route"], r["position"])):
        rows = got.setdefault(r["route"], [])
        assert r["position"] == len(rows)
        rows.append(json.loads(r["body"]))

    board = got["/trains/current"]
    assert [(r["train_id"], r["line_code"], r["current_location"], r["freshness_status"]) for r in board] == [
        ("T2", "UNASSIGNED", "Location unavailable", "stale"),
        ("T1", "ZU", "At Maxwell Cross", "fresh"),
    ]
    assert len(board[0]) == 21 and board[0]["next_station_name"] is None and utc(board[1]["last_seen_at"]) == "2026-03-02T05:01:10.000000+00:00"
    lines = [(r["line_code"], r["line_name"], r["active_trains"], r["stale_trains"]) for r in got["/routes/reliability"]]
    assert lines == [("UNASSIGNED", "Unassigned / Non-Revenue", 1, 1), ("ZU", "Zuri", 1, 0)]
    health = {r["source_name"]: (r["latest_record_count"], r["latest_response_status"], r["last_successful_fetch_at"] is None) for r in got["/feed-health"]}
    assert health == {"metro_lines": (1, 200, False), "metro_standard_routes": (1, 200, False), "metro_stations": (3, 200, False), "metro_train_positions": (1, 500, True)}
    history = [(r["window_start"][11:16], r["line_code"], r["active_trains"], r["stale_trains"], r["no_passenger_trains"]) for r in got["/history/line-activity"]]
    assert history == [("05:01", "UNASSIGNED", 1, 1, 0), ("05:01", "ZU", 1, 0, 1), ("05:00", "UNASSIGNED", 1, 0, 0), ("05:00", "ZU", 1, 0, 0)]
    feeds = [(r["observed_at"][11:19], r["source_name"]) for r in got["/history/feed-health"]]
    names = ["metro_lines", "metro_standard_routes", "metro_stations", "metro_train_positions"]
    assert feeds == [(t, n) for t in ("05:01:10", "05:00:10") for n in names]


def test_envelopes_of_polls(spark, folder):
    rows = {r["ingestion_batch_id"]: r for r in poll_views.poll_envelopes(spark, folder).collect()}
    assert set(rows) == {"s1", "l1", "r1", "d1", "d2"}
    d1 = rows["d1"]
    assert (d1["message_version"], d1["source_name"], d1["endpoint"], d1["response_status"], d1["record_count"]) == (1, "train_positions", "/positions", 200, 2)
    assert d1["fetched_at"] == "2026-03-02T05:00:10+00:00" and len(d1["content_hash"]) == 64


def test_a_stream_samples_its_history_once_per_micro_batch(spark, folder):
    rows = live_line_history(spark, folder).collect()
    newest = [(r["line_code"], r["active_trains"]) for r in rows if r["window_start"] == max(r["window_start"] for r in rows)]
    assert sorted(newest) == [("UNASSIGNED", 1), ("ZU", 1)]
