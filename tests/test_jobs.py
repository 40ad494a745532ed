"""Jobs: batch refresh, the feed stream, and the relational round trip (made-up rows)."""

from builders import LINES, STATIONS, LandingBuilder, at, record, routes

from railboard.plans import refresh
from railboard.streaming.recovery import run_interrupted
from railboard.streaming.sources import file_message_stream

ROUTE = routes(("ZU", 1, [(1, 101, "HQ1"), (2, 102, None), (3, 103, "MX2")]))


def poll_landing(spark, folder):
    b = LandingBuilder()
    b.reference_poll("stations", "s1", at(-50), STATIONS)
    b.reference_poll("lines", "l1", at(-50), LINES)
    b.reference_poll("standard_routes", "r1", at(-50), ROUTE)
    b.position_poll("p1", at(0), {"TrainPositions": [record("T1", 101), record("T2", 102)]})
    b.position_poll("p2", at(60), {"TrainPositions": [record("T1", 103)]})
    b.position_poll("p3", at(70), {"statusCode": 503}, status=503)
    return b.write(spark, folder)


def test_a_table_in_several_files_streams_whole(spark, tmp_path):
    rows = [("t", 0, k, None, "key", "{}") for k in range(9)]
    schema = "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, key string, value string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "messages.parquet"))
    stream = file_message_stream(spark, str(tmp_path / "messages.parquet"))
    query = stream.writeStream.format("memory").queryName("several_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("several_files").count() == 9


def landed(spark, tmp_path, builder, name):
    folder = tmp_path / name
    folder.mkdir()
    return builder.write(spark, folder)


def test_an_interruption_repeats_one_of_several_micro_batches(spark, tmp_path):
    b = LandingBuilder()
    polls = 8 * spark.sparkContext.defaultParallelism
    for k in range(polls):
        b.position_poll_messages(f"p{k}", at(k), [record("T1", 101), record("T1", 101, cars=6)])
    tables = run_interrupted(spark, landed(spark, tmp_path, b, "landing")).newest()
    assert len(tables.parts(refresh.RAW)) > 1
    assert (tables.table(refresh.RAW).count(), tables.table(refresh.EVENTS).count()) == (2 * polls, polls)
