"""Decoding, rejects, poll metadata, publishing and reference dimensions (made-up rows)."""

import json

from builders import LINES, MESSAGE_SCHEMA, STATIONS, LandingBuilder, at, record, routes

from railboard.operators import bronze
from railboard.plans import poll_views, silver_views
from railboard.sources import messages
from railboard.sources.tables import Landing


def test_every_message_is_decoded_or_rejected(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll_messages("p1", at(0), [record("T1", 1), {"TrainId": "T2", "CircuitId": "12", "Extra": {"x": [1, 2]}}])
    # Deliberately broken values, made up for the test.
    b.raw_position_message('{"message_version":1,"ingestion_batch_id":"p2","fetched_at":"2026-03-0', "k", at(1))
    b.raw_position_message('["not", "an", "object"]', "k", at(1))
    b.raw_position_message('{"fetched_at":"2026-03-02T05:00:00Z"}', "k", at(1))
    b.raw_position_message('{"ingestion_batch_id":"p3","fetched_at":"soon"}', "k", at(1))
    b.raw_position_message('{"ingestion_batch_id":"p4","fetched_at":"2026-03-02T05:00:00","record":"odd"}', "k", at(1))
    folder = b.write(spark, tmp_path)

    decoded = silver_views.decode_position_messages(spark, folder).collect()
    rejects = silver_views.message_rejects(spark, folder).collect()
    assert len(decoded) + len(rejects) == len(b.position_messages)
    assert len(rejects) == 4
    by_batch = {r["ingestion_batch_id"]: r for r in decoded}
    assert by_batch["p4"]["train_id"] is None  # a record that is not an object gives NULL fields
    t2 = [r for r in decoded if r["train_id"] == "T2"][0]
    assert t2["circuit_id"] == 12


def test_redelivered_message_adds_no_event(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll_messages("p1", at(0), [record("T1", 1)])
    topic, part, _, ts, key, value = b.position_messages[0]
    b.raw_position_message(value, key, ts)
    folder = b.write(spark, tmp_path)
    assert len(silver_views.decode_position_messages(spark, folder).collect()) == 2
    assert len(silver_views.message_events(spark, folder).collect()) == 1


def test_record_counts_and_fingerprints(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll("a", at(0), {"TrainPositions": [record("T1", 1), record("T2", 2)]})
    b.position_poll("b", at(10), {"TrainPositions": []})
    b.position_poll("c", at(20), {"TrainPositions": None})
    b.position_poll("d", at(30), {"statusCode": 503}, status=503)
    b.reference_poll("lines", "e", at(0), '{"Lines": [{"LineCode": "ZU", "DisplayName": "Zuri"}]}')
    b.reference_poll("lines", "f", at(1), '{"Lines":[{"DisplayName":"Zuri","LineCode":"ZU"}]}')
    folder = b.write(spark, tmp_path)
    counts = {r["ingestion_batch_id"]: r["record_count"] for r in poll_views.poll_record_counts(spark, folder).collect()}
    assert counts == {"a": 2, "b": 0, "c": None, "d": None, "e": 1, "f": 1}
    hashes = {r["ingestion_batch_id"]: r["content_hash"] for r in poll_views.poll_fingerprints(spark, folder).collect()}
    assert hashes["e"] == hashes["f"] == "a7c9023d27339a3642b77f8db7b5dc0b109ec37db5a8c1779dd35264477bb995"


def test_fan_out_keys_and_snapshot_messages(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll(
        "batch-1",
        at(0),
        {"TrainPositions": [record("K58", 1, number="912", line="ZU"), record(None, 2), record("", 3)]},
    )
    b.reference_poll("stations", "batch-1", at(0), STATIONS)
    folder = b.write(spark, tmp_path)
    fan = poll_views.fan_out_positions(spark, folder).orderBy("record_index").collect()
    assert [(r["key"], r["record_index"], r["record_count"]) for r in fan] == [
        ("K58", 0, 3),
        ("batch-1", 1, 3),
        ("batch-1", 2, 3),
    ]
    assert fan[0]["topic"] == "metro.train_positions.raw"
    snap = poll_views.snapshot_messages(spark, folder).collect()[0]
    assert (snap["key"], snap["payload_kind"], snap["record_count"]) == ("stations:batch-1", "snapshot", 3)


def test_published_messages_decode_without_rejects(spark, tmp_path):
    from railboard.sources import messages as msg

    b = LandingBuilder()
    b.position_poll("p1", at(0), {"TrainPositions": [record("T1", 1), record(None, None)]})
    b.reference_poll("lines", "l1", at(0), LINES)
    folder = b.write(spark, tmp_path)
    published = poll_views.message_publish(spark, folder)
    value = json.loads(published.where("topic = 'metro.train_positions.raw'").first()["value"])
    assert "record" in value and isinstance(value["record"], dict) and "content_hash" in value
    positions = published.where("topic = 'metro.train_positions.raw'").selectExpr(
        "topic", "0 AS kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset", "CAST(NULL AS TIMESTAMP) AS broker_ts", "key", "value"
    )
    snapshots = published.where("topic <> 'metro.train_positions.raw'").selectExpr(
        "topic", "0 AS kafka_partition", "CAST(0 AS BIGINT) AS kafka_offset", "CAST(NULL AS TIMESTAMP) AS broker_ts", "key", "value"
    )
    assert msg.message_rejects(positions, snapshots).count() == 0
    assert msg.decode_position_messages(positions).count() == 2
    assert msg.decode_snapshot_messages(snapshots).count() == 1


def test_stations_survive_and_null_fields_overwrite(spark, tmp_path):
    b = LandingBuilder()
    b.reference_poll("stations", "s1", at(0), STATIONS)
    b.reference_poll(
        "stations",
        "s2",
        at(10),
        {"Stations": [{"Code": "HQ1", "Name": "Harbour Quay Renamed"}, {"Code": "MX2", "Name": "Maxwell Cross", "Lat": None}]},
    )
    b.reference_poll("stations", "s3", at(20), {"statusCode": 503}, status=503)
    b.reference_poll("stations", "s4", at(30), {"Stations": [{"Code": None, "Name": "No code"}, {"Code": "A09", "Name": None}]})
    folder = b.write(spark, tmp_path)
    stations = {r["station_code"]: r for r in silver_views.station_dimension(spark, folder).collect()}
    assert set(stations) == {"HQ1", "MX2", "PT3"}
    assert stations["HQ1"]["station_name"] == "Harbour Quay Renamed"
    assert stations["PT3"]["source_batch_id"] == "s1"
    rejects = silver_views.reference_rejects(spark, folder).collect()
    assert sorted(r["element_index"] for r in rejects) == [0, 1]


def test_routes_are_wiped_by_an_empty_newest_snapshot(spark, tmp_path):
    b = LandingBuilder()
    b.reference_poll("standard_routes", "r1", at(0), routes(("ZU", 1, [(1, 101, "HQ1"), (1, 101, "MX2")])))
    folder_one = tmp_path / "one"
    folder_one.mkdir()
    kept = silver_views.route_circuits(spark, b.write(spark, folder_one)).collect()
    assert [(r["circuit_id"], r["station_code"]) for r in kept] == [(101, "MX2")]  # last duplicate wins
    b.reference_poll("standard_routes", "r2", at(10), {"StandardRoutes": []})
    folder_two = tmp_path / "two"
    folder_two.mkdir()
    assert silver_views.route_circuits(spark, b.write(spark, folder_two)).count() == 0


def test_latest_snapshot_can_be_a_failed_poll(spark, tmp_path):
    b = LandingBuilder()
    b.reference_poll("lines", "l1", at(0), LINES)
    b.reference_poll("lines", "l2", at(10), {"statusCode": 503}, status=503)
    b.position_poll("p1", at(5), {"TrainPositions": []})
    folder = b.write(spark, tmp_path)
    latest = {r["source_name"]: r for r in silver_views.latest_snapshots(spark, folder).collect()}
    assert latest["lines"]["response_status"] == 503
    land = Landing(spark, folder)
    assert land.reference_polls.count() == 2


def test_strict_decoding_fails_on_a_bad_message(spark, tmp_path):
    import pytest

    from railboard.sources.messages import StrictModeError

    b = LandingBuilder()
    b.position_poll_messages("p1", at(0), [record("T1", 1)])
    folder_ok = tmp_path / "ok"
    folder_ok.mkdir()
    ok = b.write(spark, folder_ok)
    assert silver_views.decode_position_messages(spark, ok, strict=True).count() == 1
    # A truncated value, made up for the test.
    b.raw_position_message('{"ingestion_batch_id":"p2","fetched_', "k", at(1))
    folder_bad = tmp_path / "bad"
    folder_bad.mkdir()
    bad = b.write(spark, folder_bad)
    with pytest.raises(StrictModeError):
        silver_views.message_events(spark, bad, strict=True)
    assert silver_views.message_events(spark, bad).count() == 1


def test_only_whole_json_objects_decode_and_bodies_keep_their_type(spark):
    # Envelopes and broken values made up for the test.
    envelope = {
        "ingestion_batch_id": "b1", "fetched_at": "2026-03-02T05:00:00+0530", "source_name": "lines",
        "request_params": {"n": 5}, "response_body": "maintenance ",
    }
    text = json.dumps(envelope)
    broken = [text + end for end in (" garbage", "}", "]}", text, "," + text, ', "x": 1')] + [text[:-3], text.replace('"', "'")]
    values = [text, f"  {text}\n", json.dumps(envelope | {"response_body": '{"Lines":[]}'}), *broken]
    rows = [("t", 0, k, None, "k", value) for k, value in enumerate(values)]
    landed = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    for classify in (messages.classify_position_messages, messages.classify_snapshot_messages):
        reasons = [r["reason"] for r in classify(landed).orderBy("kafka_offset").collect()]
        assert reasons == [None] * 3 + ["invalid JSON"] * len(broken)
    bodies = [r["response_body"] for r in messages.decode_snapshot_messages(landed).orderBy("kafka_offset").collect()]
    assert [json.loads(b) for b in bodies] == ["maintenance ", "maintenance ", '{"Lines":[]}']
    raw = bronze.raw_rows_from_snapshot_messages(messages.classify_snapshot_messages(landed)).collect()
    assert [json.loads(r["request_params"]) for r in raw] == [{"n": 5}] * 3


def test_published_messages_read_back_without_rejects(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll("p1", at(0), {"TrainPositions": [record("T1", 1), record(None, 2)]})
    b.reference_poll("stations", "s1", at(0), STATIONS)
    written = poll_views.message_publish(spark, b.write(spark, tmp_path))
    landed = written.selectExpr("topic", "0 AS kafka_partition", "0L AS kafka_offset", "current_timestamp() AS broker_ts", "key", "value")
    positions = messages.decode_position_messages(landed.where("topic = 'metro.train_positions.raw'")).collect()
    assert {(r["key"], r["train_id"], r["circuit_id"]) for r in positions} == {("T1", "T1", 1), ("p1", None, 2)}
    stations = messages.decode_snapshot_messages(landed.where("topic = 'metro.stations.raw'")).collect()
    assert [json.loads(r["response_body"]) for r in stations] == [STATIONS] and written.count() == 3


def test_java_compiles_the_decoding(spark, tmp_path):
    b = LandingBuilder()
    b.position_poll_messages("p1", at(0), [record("T1", 101)])
    decoded = messages.classify_position_messages(Landing(spark, b.write(spark, tmp_path)).position_messages)
    stages = decoded._jdf.queryExecution().debug().codegenToSeq()
    # Java only interprets methods of more than 8,000 bytes, which takes several times as long for each message.
    assert max(stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())) <= 8000
