"""History backfills and the as-of join against brute-force versions (made-up rows)."""

import datetime as dt
import random

from builders import LINES, STATIONS, LandingBuilder, at, record, routes
from railboard.operators.asof import asof_backward
from railboard.operators.board import build_board
from railboard.operators.events import latest_positions


def busy_landing(spark, tmp_path):
    b = LandingBuilder()
    b.snapshot_message("stations", "s1", at(-100), STATIONS)
    b.snapshot_message("lines", "l1", at(-100), LINES)
    b.snapshot_message("standard_routes", "r1", at(-100), routes(("ZU", 1, [(1, 101, "HQ1"), (2, 102, None), (3, 103, "MX2")])))
    # Polls every 20 s for 4 minutes; T2 goes silent after the first minute.
    for i in range(12):
        recs = [record("T1", 101 + i % 3, service="Normal" if i % 2 else "NoPassengers")]
        if i < 3:
            recs.append(record("T2", 102, line="ZU" if i else None))
        b.position_poll_messages(f"poll-{i:02d}", at(20 * i + 1), recs)
    # A late message: stored under its own (older) poll time.
    b.position_poll_messages("poll-late", at(35), [record("T3", 103)])
    # A wrong date, centuries before all others.
    b.position_poll_messages("poll-wrong", dt.datetime(1, 6, 1, tzinfo=dt.timezone.utc), [record("T4", 103, line="XX")])
    return b.write(spark, tmp_path)


def test_asof_backward_matches_a_scan(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    right = {}
    for key in ("a", "b"):
        for _ in range(40):
            t = base + dt.timedelta(seconds=rng.randrange(0, 4 * 3600))
            right[(key, t)] = rng.randrange(1000)
    probes = [(k, base + dt.timedelta(seconds=rng.randrange(0, 5 * 3600))) for k in ("a", "b", "c") for _ in range(60)]
    probes = sorted(set(probes))
    rdf = spark.createDataFrame([(k, t, v) for (k, t), v in right.items()], "k string, t timestamp, v int")
    pdf = spark.createDataFrame(probes, "k string, p timestamp")
    got = {(r["k"], r["p"]): r["v"] for r in asof_backward(pdf, rdf, ["k"], "p", "t", "v", bucket_seconds=600).collect()}

    def scan(key, t):
        earlier = [(rt, v) for (rk, rt), v in right.items() if rk == key and rt <= t]
        return max(earlier)[1] if earlier else None

    assert len(got) == len(probes)
    assert all(got[(k, t)] == scan(k, t) for k, t in probes)
