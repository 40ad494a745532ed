"""Running the feed stream, and queries over what it leaves behind.

``run_feed_stream`` consumes position and reference messages (a broker or
landed files) from the earliest offset with offsets checkpointed, applies
each micro-batch with ``FeedStreamSink`` and returns the warehouse.  The
``(spark, folder)`` functions below run it over a landing folder's message
tables and return one stored table each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from railboard.operators.board import build_board
from railboard.operators.publish import publish_messages, write_messages
from railboard.plans import refresh
from railboard.plans.warehouse import Snapshot, Warehouse
from railboard.session import new_run_dir
from railboard.sources.tables import POSITION_MESSAGES, REFERENCE_MESSAGES, Landing, table_path
from railboard.streaming.sink import FEED_CLOCK, FeedStreamSink
from railboard.streaming.sources import file_message_stream, position_topic, published_message_stream, reference_topics


def run_feed_stream(
    messages: DataFrame,
    warehouse_root: str,
    checkpoint_location: str,
    as_of=FEED_CLOCK,
    settings: refresh.RefreshSettings | None = None,
    available_now: bool = True,
    skip_empty: bool = True,
    sink: FeedStreamSink | None = None,
    wait: bool = True,
):
    """Start the stream; with ``available_now`` it ends when everything available is applied, and ``wait`` waits for that.

    ``skip_empty=False`` refreshes the board and feed health even after an
    empty micro-batch (as the reference stream does, so freshness moves on).
    """
    sink = sink or FeedStreamSink(warehouse_root, as_of=as_of, settings=settings, skip_empty=skip_empty)
    writer = messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_location)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        if wait:
            query.awaitTermination()
        return query
    return writer.start()


def folder_stream(spark: SparkSession, folder: str, tables: list[str]) -> DataFrame:
    """The landed message tables of a folder as one stream."""
    return reduce(DataFrame.unionByName, [file_message_stream(spark, table_path(folder, t)) for t in tables])


def _run_over_folder(spark: SparkSession, folder: str, tables: list[str], label: str, skip_empty: bool = True) -> Snapshot:
    run = new_run_dir(spark, label)
    run_feed_stream(folder_stream(spark, folder, tables), f"{run}/warehouse", f"{run}/checkpoint", skip_empty=skip_empty)
    return Warehouse(spark, f"{run}/warehouse").newest()


def board_of(tables: Snapshot) -> DataFrame:
    """The stored board; an empty one if no job has made any."""
    board = tables.table(refresh.BOARD)
    if board is None:
        board = build_board(tables.spark.createDataFrame([], refresh.EVENT_SCHEMA), refresh.current_dimensions(tables), None)
    return board


def position_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream position and reference messages from the earliest offset; return the final board."""
    return board_of(_run_over_folder(spark, folder, [REFERENCE_MESSAGES, POSITION_MESSAGES], "position-stream"))


def reference_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream reference snapshot messages; return the final route table."""
    tables = _run_over_folder(spark, folder, [REFERENCE_MESSAGES], "reference-stream", skip_empty=False)
    return refresh.current_dimensions(tables).routes.select(
        "line_code", "track_num", "seq_num", "circuit_id", "station_code", "source_batch_id"
    )


def live_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Line history as the stream samples it: one sample per micro-batch, last write wins."""
    tables = _run_over_folder(spark, folder, [REFERENCE_MESSAGES, POSITION_MESSAGES], "live-history", skip_empty=False)
    return refresh.history_table(tables, refresh.LINE_HISTORY)


def consume_topics(spark: SparkSession, topics: str, warehouse_root: str, checkpoints: str) -> None:
    """Apply all messages in a folder of topics with two jobs at once, positions and reference snapshots."""
    jobs = {"positions": ([position_topic()], True), "references": (reference_topics(), False)}
    running = [
        run_feed_stream(
            published_message_stream(spark, topics, names),
            warehouse_root,
            f"{checkpoints}/{job}",
            skip_empty=skip_empty,
            wait=False,
        )
        for job, (names, skip_empty) in jobs.items()
    ]
    for query in running:
        query.awaitTermination()


def publish_to_board(spark: SparkSession, folder: str) -> DataFrame:
    """The whole message path: publish landed polls to topics, consume them with both jobs, return the final board."""
    land, run = Landing(spark, folder), new_run_dir(spark, "publish-to-board")
    write_messages(publish_messages(land.position_polls, land.reference_polls), f"{run}/topics")
    consume_topics(spark, f"{run}/topics", f"{run}/warehouse", f"{run}/checkpoints")
    return board_of(Warehouse(spark, f"{run}/warehouse").newest())
