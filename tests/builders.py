"""Small landing folders built row by row for tests.

All rows here are made up for the tests: train ids, stations, lines and
batch ids are invented and do not describe a real network.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import SparkSession

T0 = dt.datetime(2026, 3, 2, 5, 0, 0, tzinfo=dt.timezone.utc)

MESSAGE_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, key string, value string"
POLL_SCHEMA = (
    "source_name string, endpoint string, request_params map<string,string>, fetched_at timestamp, "
    "ingestion_batch_id string, response_status int, payload string"
)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def iso(ts: dt.datetime) -> str:
    return ts.isoformat()


def record(train_id, circuit_id, line="ZU", direction=1, dest="MX2", number="101", seconds=5, service="Normal", cars=8):
    return {
        "TrainId": train_id,
        "TrainNumber": number,
        "CarCount": cars,
        "DirectionNum": direction,
        "CircuitId": circuit_id,
        "DestinationStationCode": dest,
        "LineCode": line,
        "SecondsAtLocation": seconds,
        "ServiceType": service,
    }


class LandingBuilder:
    """Collects landed rows and writes them as the five landing tables."""

    def __init__(self, agency: str = "metro"):
        self.agency = agency
        self.position_messages: list[tuple] = []
        self.reference_messages: list[tuple] = []
        self.position_polls: list[tuple] = []
        self.reference_polls: list[tuple] = []
        self._offset = 0

    def _next_offset(self) -> int:
        self._offset += 1
        return self._offset

    def position_poll_messages(self, batch_id: str, fetched: dt.datetime, records: list[dict], status: int = 200):
        """One position poll fanned out as record messages (one per record)."""
        for index, rec in enumerate(records):
            envelope = {
                "message_version": 1,
                "source_name": "train_positions",
                "endpoint": "/positions",
                "request_params": {},
                "fetched_at": iso(fetched),
                "ingestion_batch_id": batch_id,
                "response_status": status,
                "record_count": len(records),
                "content_hash": "h-" + batch_id,
                "payload_kind": "record",
                "record_index": index,
                "record": rec,
            }
            key = rec.get("TrainId") or batch_id
            self.raw_position_message(json.dumps(envelope), key, fetched)

    def raw_position_message(self, value: str, key: str, arrived: dt.datetime):
        self.position_messages.append(
            (f"{self.agency}.train_positions.raw", 0, self._next_offset(), arrived, key, value)
        )

    def snapshot_message(self, source: str, batch_id: str, fetched: dt.datetime, body: dict, status: int = 200):
        envelope = {
            "message_version": 1,
            "source_name": source,
            "endpoint": "/" + source,
            "request_params": {},
            "fetched_at": iso(fetched),
            "ingestion_batch_id": batch_id,
            "response_status": status,
            "record_count": None,
            "content_hash": None,
            "payload_kind": "snapshot",
            "response_body": body,
        }
        self.reference_messages.append(
            (f"{self.agency}.{source}.raw", 0, self._next_offset(), fetched, f"{source}:{batch_id}", json.dumps(envelope))
        )

    def position_poll(self, batch_id: str, fetched: dt.datetime, body, status: int = 200):
        payload = body if isinstance(body, str) else json.dumps(body)
        self.position_polls.append(("train_positions", "/positions", {}, fetched, batch_id, status, payload))

    def reference_poll(self, source: str, batch_id: str, fetched: dt.datetime, body, status: int = 200):
        payload = body if isinstance(body, str) else json.dumps(body)
        self.reference_polls.append((source, "/" + source, {}, fetched, batch_id, status, payload))

    def reference_everywhere(self, source: str, batch_id: str, fetched: dt.datetime, body: dict, status: int = 200):
        """The same snapshot as a poll and (under another batch id) as a message."""
        self.reference_poll(source, batch_id, fetched, body, status)
        self.snapshot_message(source, batch_id + "-m", fetched, body, status)

    def write(self, spark: SparkSession, folder: Path) -> str:
        tables = {
            "position_messages": (self.position_messages, MESSAGE_SCHEMA),
            "reference_messages": (self.reference_messages, MESSAGE_SCHEMA),
            "position_polls": (self.position_polls, POLL_SCHEMA),
            "reference_polls": (self.reference_polls, POLL_SCHEMA),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        samples = (
            "run_id string, captured_at timestamp, bronze_rows bigint, silver_rows bigint, line_history_rows bigint, "
            "feed_history_rows bigint, lag_seconds int, p50_seconds int, p95_seconds int"
        )
        spark.createDataFrame([], samples).write.parquet(str(folder / "metric_samples.parquet"))
        return str(folder)


# A tiny network: stations HQ1 Harbour Quay, MX2 Maxwell Cross, PT3 Pottery Hill; line ZU from HQ1 to MX2.
STATIONS = {
    "Stations": [
        {"Code": "HQ1", "Name": "Harbour Quay"},
        {"Code": "MX2", "Name": "Maxwell Cross"},
        {"Code": "PT3", "Name": "Pottery Hill"},
    ]
}
LINES = {"Lines": [{"LineCode": "ZU", "DisplayName": "Zuri", "StartStationCode": "HQ1", "EndStationCode": "MX2"}]}


def routes(*tracks) -> dict:
    """``tracks`` are (line, track, [(seq, circuit, station), ...])."""
    return {
        "StandardRoutes": [
            {
                "LineCode": line,
                "TrackNum": track,
                "TrackCircuits": [{"SeqNum": s, "CircuitId": c, "StationCode": st} for s, c, st in circuits],
            }
            for line, track, circuits in tracks
        ]
    }
