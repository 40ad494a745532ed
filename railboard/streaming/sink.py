"""The micro-batch sink of the feed stream: one writer for every stored table.

Each micro-batch may hold position messages and reference snapshots.  The
snapshots are applied first, then the positions, then the board, feed health
and (optionally) one history sample at the batch's newest fetch time.  All
writes go to the batch's own load, named by the stream's id and the batch's
number and committed at the end (``railboard.plans.warehouse``).  A
micro-batch replayed after a failure rewrites its own output, or is skipped if
it was committed, and so adds nothing.  No watermark is used: a late message is stored like any other and
reaches the board only if it is its train's newest valid event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railboard.operators import bronze
from railboard.operators import dimensions as dim_ops
from railboard.operators import events as event_ops
from railboard.operators.board import max_instant_micros
from railboard.plans import refresh
from railboard.plans.warehouse import Load, Warehouse
from railboard.sources import messages as msg
from railboard.streaming.sources import reference_topics

# Reference-time policies for the board of each micro-batch.
FEED_CLOCK = "feed_clock"  # newest fetch time seen so far (repeatable replays)
WALL_CLOCK = "wall_clock"  # the time the batch runs (live boards)

# What the steps read of each position message.
STORED_FIELDS = list(dict.fromkeys([*msg.REJECT_COLUMNS, *bronze.MESSAGE_FIELDS, *msg.RECORD_COLUMNS]))


class FeedStreamSink:
    """``foreachBatch`` function applying each micro-batch to a warehouse."""

    def __init__(
        self,
        warehouse_root: str,
        as_of=FEED_CLOCK,
        settings: refresh.RefreshSettings | None = None,
        sample_history: bool = True,
        skip_empty: bool = True,
        boards: bool = True,
    ):
        """Without ``boards`` only raw rows and events are stored, for archives that serve no board."""
        self.warehouse_root = warehouse_root
        self.as_of = as_of
        self.settings = settings or refresh.RefreshSettings()
        self.sample_history = sample_history
        self.skip_empty = skip_empty
        self.boards = boards

    def _as_of(self, load: Load):
        if self.as_of == FEED_CLOCK:
            return refresh.newest_fetch_micros(load)
        if self.as_of == WALL_CLOCK:
            return dt.datetime.now(dt.timezone.utc)
        return self.as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.skip_empty and batch.isEmpty():
            return
        spark = batch.sparkSession
        # The id stays the same when the stream restarts from its checkpoint.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load = Load(Warehouse(spark, self.warehouse_root), stream, f"{stream}-{batch_id}")
        if load.is_committed():
            return
        ref_topics = reference_topics(self.settings.agency)

        # Parse each message once per micro-batch; every step below reuses it. Positions may be more than memory
        # holds, and most steps need few of their fields, so they are stored by column.
        positions = msg.classify_position_messages(batch.where(~F.col("topic").isin(*ref_topics))).select(*STORED_FIELDS)
        snapshots = msg.classify_snapshot_messages(batch.where(F.col("topic").isin(*ref_topics)))
        snapshots = snapshots.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            positions = load.stage(positions)
            self.land(load, positions, snapshots)
            self.commit(load, lambda load: self.settle(load, positions))
        finally:
            load.clear_staged()
            snapshots.unpersist()

    def commit(self, load: Load, settle: Callable[[Load], None]) -> None:
        load.commit(settle)

    def land(self, load: Load, positions: DataFrame, snapshots: DataFrame) -> None:
        """Store what the micro-batch brings, whatever other jobs do meanwhile."""
        rejects = positions.where(F.col("reason").isNotNull()).select(*msg.REJECT_COLUMNS).unionByName(
            snapshots.where(F.col("reason").isNotNull()).select(*msg.REJECT_COLUMNS)
        )
        rejects = load.append(rejects, refresh.REJECTS)
        if self.settings.strict:
            msg.raise_if_any(rejects, "messages")

        raw = bronze.raw_rows_from_position_messages(positions).unionByName(
            bronze.raw_rows_from_snapshot_messages(snapshots)
        )
        raw_load = refresh.append_raw(load, raw)
        if self.boards:
            refresh.apply_feed_state(load, raw_load)

        # Snapshots arrive rarely and positions often: each half runs only when
        # the micro-batch carries it, and a table that is skipped keeps its
        # newest version.
        decoded_snapshots = snapshots.where(F.col("reason").isNull())
        if not decoded_snapshots.isEmpty():
            refresh.apply_reference(load, dim_ops.snapshots_from_messages(decoded_snapshots), self.settings)
        decoded = positions.where(F.col("reason").isNull())
        if not decoded.isEmpty():
            refresh.advance_clock(load, decoded.select("fetched_at"))

    def settle(self, load: Load, positions: DataFrame) -> None:
        """Insert new events and rebuild the board and feed health from the tables of all jobs."""
        decoded = positions.where(F.col("reason").isNull())
        if refresh.CLOCK in load.written and not load.is_settled(refresh.EVENTS):
            refresh.insert_events(load, event_ops.candidates_from_messages(decoded))
        if not self.boards:
            return
        as_of = self._as_of(load)
        board = refresh.rebuild_board(load, as_of, self.settings)
        feed_health = refresh.rebuild_feed_health(load, as_of, self.settings)
        if self.sample_history:
            refresh.sample_history(load, board, feed_health, max_instant_micros(decoded, "fetched_at"))
