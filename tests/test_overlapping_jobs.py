"""Jobs that write the same stored tables at the same time (made-up rows)."""

import pytest
from builders import LINES, STATIONS, LandingBuilder, at, record, routes
from oracles import multiset_diff, rows_of_spark
from railboard.plans.feeds import PollFeed
from railboard.streaming.jobs import publish_to_board
from railboard.streaming.sink import FeedStreamSink

ROUTE = routes(("ZU", 1, [(1, 101, "HQ1"), (2, 102, None), (3, 103, "MX2")]))


def landing(spark, tmp_path):
    b = LandingBuilder()
    b.reference_everywhere("stations", "s1", at(-50), STATIONS)
    b.reference_everywhere("lines", "l1", at(-50), LINES)
    b.reference_everywhere("standard_routes", "r1", at(-50), ROUTE)
    for poll, seconds, records in (("p1", 0, [record("T1", 101), record("T2", 102)]), ("p2", 60, [record("T1", 103)])):
        b.position_poll(poll, at(seconds), {"TrainPositions": records})
        b.position_poll_messages(poll + "-m", at(seconds), records)
    folder = tmp_path / "landing"
    folder.mkdir()
    return b.write(spark, folder)


class Overtaken(FeedStreamSink):
    """Stores its micro-batch, then lets the other job run to its end before it commits."""

    def commit(self, load, settle):
        self.meanwhile()
        super().commit(load, settle)


def test_published_polls_give_the_board_of_the_polls(spark, tmp_path):
    folder = landing(spark, tmp_path)
    expected = rows_of_spark(PollFeed(spark, folder).board)
    assert len(expected) == 2
    assert multiset_diff(rows_of_spark(publish_to_board(spark, folder)), expected) == ([], [])
