"""Poll fingerprints, envelopes, fan-out and raw loads against plain Python on the landed polls."""

import hashlib
import json

from oracles import data_folder
from pyspark.sql import functions as F

from railboard.plans import poll_views
from railboard.sources.tables import Landing


def python_hash(payload: str) -> str:
    canonical = json.dumps(json.loads(payload), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(canonical.encode("utf-8")).hexdigest()


def test_position_poll_hashes_match_canonical_json(spark):
    folder = data_folder("sf0.01")
    polls = Landing(spark, folder).position_polls.select("ingestion_batch_id", "payload").collect()
    ours = {
        r["ingestion_batch_id"]: r["content_hash"]
        for r in poll_views.poll_fingerprints(spark, folder).where(F.col("source_name") == "train_positions").collect()
    }
    for row in polls:
        assert ours[row["ingestion_batch_id"]] == python_hash(row["payload"])


def test_fan_out_records_equal_poll_elements(spark):
    folder = data_folder("sf0.01")
    polls = {r["ingestion_batch_id"]: json.loads(r["payload"]) for r in Landing(spark, folder).position_polls.collect()}
    fanned = poll_views.fan_out_positions(spark, folder).collect()
    # Polls landed twice fan out twice.
    landed = Landing(spark, folder).position_polls.groupBy("ingestion_batch_id").count().collect()
    copies = {r["ingestion_batch_id"]: r["count"] for r in landed}
    expected = sum(
        copies[b] * len(body["TrainPositions"]) for b, body in polls.items() if isinstance(body.get("TrainPositions"), list)
    )
    assert len(fanned) == expected
    for m in fanned[:500]:
        element = polls[m["ingestion_batch_id"]]["TrainPositions"][m["record_index"]]
        assert json.loads(m["record"]) == element
        train = element.get("TrainId")
        assert m["key"] == (train if isinstance(train, str) and train != "" else m["ingestion_batch_id"])


def test_raw_loads_keep_every_row(spark):
    folder = data_folder("odd")
    land = Landing(spark, folder)
    raw = poll_views.poll_bronze_load(spark, folder)
    assert raw.count() == land.position_polls.count() + land.reference_polls.count()
    month = raw.select((F.col("fetch_month") == F.date_format("fetched_at", "yyyy-MM")).alias("ok")).distinct().collect()
    assert [r["ok"] for r in month] == [True]
    ids = raw.groupBy("source_name", "ingestion_batch_id").agg(F.countDistinct("raw_id").alias("n")).collect()
    assert all(r["n"] == 1 for r in ids)
    params = {r["request_params"] for r in raw.collect()}
    assert all(json.loads(p) is not None for p in params)
    messages = poll_views.message_bronze_load(spark, folder)
    positions = messages.where(F.col("source_name") == "train_positions")
    assert positions.where(F.col("record_count") != 1).count() == 0
