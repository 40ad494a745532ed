"""A run of the feed stream that is interrupted twice, to show that nothing is lost or doubled.

The stream fails once after writing a micro-batch but before committing it,
and once between its own commit and that of Spark.  Each time it restarts from
its checkpoint, and Spark replays the micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.plans import refresh
from railboard.plans.warehouse import Load, Warehouse
from railboard.session import new_run_dir
from railboard.sources.tables import MESSAGE_COLUMNS, Landing
from railboard.streaming.jobs import run_feed_stream
from railboard.streaming.sink import FeedStreamSink
from railboard.streaming.sources import file_message_stream


class Interruption(RuntimeError):
    """The planned failure."""


class InterruptedSink(FeedStreamSink):
    """Fails at its first commit, and right after its second."""

    commits = 0

    def commit(self, load: Load, settle: Callable[[Load], None]) -> None:
        self.commits += 1
        if self.commits == 1:
            raise Interruption("before the commit")
        super().commit(load, settle)
        if self.commits == 2:
            raise Interruption("after the commit")


def run_interrupted(spark: SparkSession, folder: str, micro_batches: int = 4) -> Warehouse:
    """Stream the position messages of a folder with two interruptions; return the stored tables."""
    run = new_run_dir(spark, "stream-recovery")
    # Several micro-batches, so that an interruption repeats one of them and not the whole history. The messages of a
    # poll stay together, and with them the copies of an event. Each micro-batch has as many files as tasks run at once.
    files = spark.sparkContext.defaultParallelism
    poll = F.coalesce(F.get_json_object("value", "$.ingestion_batch_id"), "value")
    messages = Landing(spark, folder).position_messages.select(*MESSAGE_COLUMNS)
    messages.repartition(micro_batches * files, poll).write.parquet(f"{run}/messages")
    sink = InterruptedSink(f"{run}/warehouse", skip_empty=False)
    for _ in range(3):
        messages = file_message_stream(spark, f"{run}/messages", max_files_per_trigger=files)
        try:
            run_feed_stream(messages, sink.warehouse_root, f"{run}/checkpoint", sink=sink)
        except StreamingQueryException as error:
            if Interruption.__name__ not in str(error):
                raise
    return Warehouse(spark, sink.warehouse_root)


def stream_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The events table after a stream that was interrupted and restarted."""
    return refresh.stored_events(run_interrupted(spark, folder))
