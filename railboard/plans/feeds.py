"""The three ways a board is fed, as lazily built plans over a landing folder.

* ``MessageFeed``  - the message path: position and reference topics.
* ``PollFeed``     - the direct poller: whole position and reference polls.
* ``CombinedFeed`` - both paths at once (their batch ids never collide).

Each feed exposes the same intermediate DataFrames (events, dimensions,
latest positions, enriched positions) so every query is a projection or
aggregation of one shared plan.  Only the board stores something: the
decoded reference snapshots, and, when no ``as_of`` is given, one row per
train, from which the newest fetch time is read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railboard.functions import rules
from railboard.operators import board as board_ops
from railboard.operators import dimensions as dim_ops
from railboard.operators import events as event_ops
from railboard.sources import messages as msg
from railboard.session import materialize
from railboard.sources.tables import Landing

DECODED_FIELDS = [
    "source_name",
    "fetched_at",
    "ingestion_batch_id",
    "response_status",
    "content_hash",
    "record_index",
    *msg.RECORD_COLUMNS,
]


class _Feed:
    """Shared plan: events -> latest per train -> enriched -> board."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of=None,
        stale_after_seconds: float = rules.STALE_AFTER_SECONDS,
    ):
        self.spark = spark
        self.landing = Landing(spark, folder)
        self._as_of = as_of
        self.stale_after_seconds = stale_after_seconds

    # Subclasses provide these two.
    @cached_property
    def candidates(self) -> DataFrame:
        raise NotImplementedError

    @cached_property
    def snapshots(self) -> DataFrame:
        raise NotImplementedError

    @cached_property
    def events(self) -> DataFrame:
        return event_ops.dedupe_events(self.candidates)

    @cached_property
    def stored_trains(self) -> DataFrame:
        return materialize(event_ops.train_states(self.candidates), "trains")

    def default_as_of(self):
        """The newest decoded fetch time."""
        return board_ops.max_instant_micros(self.stored_trains, "newest_fetched_at")

    @cached_property
    def as_of(self):
        return self._as_of if self._as_of is not None else self.default_as_of()

    @cached_property
    def dims(self) -> dim_ops.Dimensions:
        # The snapshots feed all three tables, and each table feeds several
        # lookups, so the decoded, deduplicated snapshots are stored once and
        # the small tables are folded from them inside each plan.
        return dim_ops.build_dimensions(materialize(dim_ops.distinct_snapshots(self.snapshots), "snapshots"))

    @cached_property
    def latest(self) -> DataFrame:
        return event_ops.latest_positions(self.events)

    @cached_property
    def board_positions(self) -> DataFrame:
        """The latest positions, from the stored rows if the reference time needs them anyway."""
        if self._as_of is not None:
            return self.latest
        return self.stored_trains.where("is_valid").select(*event_ops.EVENT_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        return board_ops.enriched_positions(self.latest, self.dims)

    @cached_property
    def board(self) -> DataFrame:
        return board_ops.build_board(self.board_positions, self.dims, self.as_of, self.stale_after_seconds)


class MessageFeed(_Feed):
    """Board inputs from the position and reference message topics."""

    @cached_property
    def decoded(self) -> DataFrame:
        return msg.decode_position_messages(self.landing.position_messages)

    def decode_once(self) -> MessageFeed:
        """Store what the tables need of each decoded position message (no message text), for several reads."""
        self.decoded = materialize(self.decoded.select(*DECODED_FIELDS), "positions")
        return self

    @cached_property
    def decoded_snapshots(self) -> DataFrame:
        return msg.decode_snapshot_messages(self.landing.reference_messages)

    @cached_property
    def snapshots(self) -> DataFrame:
        return dim_ops.snapshots_from_messages(self.decoded_snapshots)

    @cached_property
    def candidates(self) -> DataFrame:
        return event_ops.candidates_from_messages(self.decoded)


class PollFeed(_Feed):
    """Board inputs from whole position and reference polls."""

    @cached_property
    def snapshots(self) -> DataFrame:
        return dim_ops.snapshots_from_polls(self.landing.reference_polls)

    @cached_property
    def candidates(self) -> DataFrame:
        return event_ops.candidates_from_polls(self.landing.position_polls)

    @cached_property
    def board_positions(self) -> DataFrame:
        return self.latest

    def default_as_of(self):
        """The newest poll, even one without trains."""
        return board_ops.max_instant_micros(self.landing.position_polls, "fetched_at")


class CombinedFeed(_Feed):
    """Both landing paths: union of poll and message events, all snapshots folded together."""

    def __init__(self, spark, folder, as_of=None, stale_after_seconds=rules.STALE_AFTER_SECONDS):
        super().__init__(spark, folder, as_of, stale_after_seconds)
        self.polls = PollFeed(spark, folder, as_of, stale_after_seconds)
        self.messages = MessageFeed(spark, folder, as_of, stale_after_seconds)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.polls.snapshots.unionByName(self.messages.snapshots)

    @cached_property
    def candidates(self) -> DataFrame:
        # Batch ids of the two paths differ, so one dedup over the union equals
        # the union of the two deduplicated tables.
        return self.polls.candidates.unionByName(self.messages.candidates)

    def default_as_of(self):
        times = (self.polls.default_as_of(), super().default_as_of())
        return max((t for t in times if t is not None), default=None)
