"""Merging the many small loads of a long-running stream, while it writes and readers read.

Each micro-batch adds a folder of small files to the raw rows, events and histories. Whenever ``FAN`` folders of one
level have come together, they are merged into one of the next level. So a row is rewritten a few times in
all, a table has a few folders for each level, and a micro-batch's work stays the same however many came before.

A merge is one more commit: a reader sees the table before or after it, with the same rows, and one that stops
halfway has changed nothing. Merged folders stay for readers that began earlier; ``remove_merged`` removes those
that this process has written itself, and leaves those of earlier runs to the storage's retention rules.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.plans import refresh
from railboard.plans.warehouse import Load, Warehouse
from railboard.session import new_run_dir
from railboard.sources.tables import MESSAGE_COLUMNS, Landing
from railboard.streaming.jobs import run_feed_stream
from railboard.streaming.sink import FeedStreamSink
from railboard.streaming.sources import file_message_stream

FAN = 8
TABLES = (refresh.RAW, refresh.EVENTS, refresh.REJECTS, refresh.REFERENCE_REJECTS, refresh.LINE_HISTORY, refresh.FEED_HISTORY)


class Overtaken(Exception):
    """Another merge has replaced the same folders."""


class Compactor:
    """Merges the folders of stored tables; remembers what it has replaced."""

    def __init__(self, warehouse: Warehouse, tables: tuple[str, ...] = TABLES, fan: int = FAN):
        self.warehouse = warehouse
        self.tables = tables
        self.fan = fan
        self.merged: list[tuple[float, str, str]] = []

    def run(self) -> int:
        """Merge what is due; returns the number of merges."""
        return sum(self._merge_table(name) for name in self.tables)

    def _merge_table(self, name: str) -> int:
        merges = 0
        while True:
            load = Load(self.warehouse, "compaction", f"compaction-{uuid.uuid4().hex}")
            parts = self._due(load.base.parts(name))
            if not parts:
                return merges
            if name in refresh.HISTORY_KEYS:
                rows = refresh.history_table(load.base, name, parts)
            else:
                rows = load.base.rows(name, parts).drop("load")
            # Files of the size that Spark aims at, not one for each task and day.
            load.merge(rows.hint("rebalance", *load.base.state["tables"][name]["partition_by"]), name, parts)
            replaced = {p["load"] for p in parts}

            def settle(load: Load) -> None:
                if not replaced <= {p["load"] for p in load.base.parts(name)}:
                    raise Overtaken(name)

            try:
                load.commit(settle)
            except Overtaken:
                self.warehouse.remove(name, load.written[name]["load"])
                continue
            self.merged += [(time.monotonic(), name, part) for part in sorted(replaced)]
            merges += 1

    def _due(self, parts: list[dict]) -> list[dict]:
        """All folders of the lowest level that has enough of them; they follow one another in time."""
        for level in sorted({p["level"] for p in parts}):
            same = [p for p in parts if p["level"] == level]
            if len(same) >= self.fan:
                return same
        return []

    def remove_merged(self, after_seconds: float) -> int:
        """Remove folders merged at least ``after_seconds`` ago, the longest that a reader may take; returns how many."""
        old = [m for m in self.merged if time.monotonic() - m[0] >= after_seconds]
        self.merged = [m for m in self.merged if m not in old]
        return sum(self.warehouse.remove(name, load) for _, name, load in old)


def table_compaction(spark: SparkSession, folder: str, micro_batches: int = 9, fan: int = 4) -> DataFrame:
    """Store the position messages in many micro-batches while merging them; count each poll's raw rows and events."""
    run = new_run_dir(spark, "compaction")
    # The messages in order of arrival, in files for the micro-batches: as many for each as tasks can read at once.
    files = spark.sparkContext.defaultParallelism
    messages = Landing(spark, folder).position_messages.select(*MESSAGE_COLUMNS)
    messages.repartitionByRange(micro_batches * files, "broker_ts", "kafka_offset").write.parquet(f"{run}/messages")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    stream = run_feed_stream(
        file_message_stream(spark, f"{run}/messages", max_files_per_trigger=files),
        warehouse.root,
        f"{run}/checkpoint",
        sink=FeedStreamSink(warehouse.root, boards=False),
        wait=False,
    )
    compactor = Compactor(warehouse, fan=fan)
    while not stream.awaitTermination(2):
        compactor.run()
    compactor.fan = 2
    compactor.run()
    compactor.remove_merged(0)
    return rows_per_poll(warehouse)


def rows_per_poll(warehouse: Warehouse) -> DataFrame:
    """Raw position rows and events of each poll in the stored tables."""
    tables = warehouse.newest()
    counts = None
    for name, column in ((refresh.RAW, "raw_rows"), (refresh.EVENTS, "event_rows")):
        rows = tables.table(name)
        if rows is None:
            rows = warehouse.spark.createDataFrame([], "ingestion_batch_id string, source_name string")
        if name == refresh.RAW:
            rows = rows.where(F.col("source_name") == "train_positions")
        own = [F.lit(int(column == c)).cast("long").alias(c) for c in ("raw_rows", "event_rows")]
        rows = rows.select("ingestion_batch_id", *own)
        counts = rows if counts is None else counts.unionByName(rows)
    return counts.groupBy("ingestion_batch_id").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("event_rows").alias("event_rows"))
