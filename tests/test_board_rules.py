"""Board semantics on hand-built landings (all rows made up for the tests)."""

from builders import LINES, STATIONS, LandingBuilder, at, record, routes

from railboard.plans import silver_views

ROUTE_BETWEEN = routes(("ZU", 1, [(1, 101, "HQ1"), (2, 102, None), (3, 103, "MX2"), (4, 104, "PT3")]))


def landing(spark, tmp_path, positions, route_body=ROUTE_BETWEEN, lines=LINES, stations=STATIONS):
    b = LandingBuilder()
    b.snapshot_message("stations", "s1", at(-100), stations)
    b.snapshot_message("lines", "l1", at(-100), lines)
    b.snapshot_message("standard_routes", "r1", at(-100), route_body)
    for i, recs in enumerate(positions):
        b.position_poll_messages(f"batch-{i}", at(10 * i), recs)
    return b.write(spark, tmp_path)


def test_dedup_keeps_first_of_records_differing_only_in_car_count(spark, tmp_path):
    folder = landing(spark, tmp_path, [[record("T1", 101, cars=6), record("T1", 101, cars=8)], [record("T1", 101)]])
    events = silver_views.message_events(spark, folder).collect()
    assert len(events) == 2
    first_poll = [e for e in events if e["ingestion_batch_id"] == "batch-0"]
    assert [(e["record_index"], e["car_count"]) for e in first_poll] == [(0, 6)]
