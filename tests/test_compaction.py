"""Merging stored tables while a stream writes and a reader reads (made-up rows)."""

from collections import Counter

from builders import LandingBuilder, at, record
from railboard.plans.silver_views import decode_position_messages, message_events
from railboard.streaming.compaction import table_compaction


def test_counts_after_a_compacted_stream(spark, tmp_path):
    b = LandingBuilder()
    for k in range(6):
        b.position_poll_messages(f"p{k}", at(10 * k), [record("T1", 101), record("T2", 102), record("T1", 101, cars=6)])
    b.position_messages += b.position_messages[:4]  # delivered again
    folder = b.write(spark, tmp_path)
    got = {r["ingestion_batch_id"]: (r["raw_rows"], r["event_rows"]) for r in table_compaction(spark, folder, micro_batches=5, fan=2).collect()}
    raw, events = (Counter(r["ingestion_batch_id"] for r in query(spark, folder).collect()) for query in (decode_position_messages, message_events))
    assert got == {poll: (raw[poll], events[poll]) for poll in raw} and sum(raw.values()) == 22
