"""Reports, metrics and plan shape (made-up rows)."""

import datetime as dt
import io
from contextlib import redirect_stdout

from railboard.operators import metrics, reports
from railboard.plans.feeds import MessageFeed
from oracles import data_folder

BOARD_SCHEMA = "train_id string, train_number string, line_code string, line_name string, direction_num int, freshness_status string, last_seen_at timestamp, current_location string"


def board(spark, rows):
    return spark.createDataFrame(rows, BOARD_SCHEMA)


def test_current_trains_puts_nulls_last(spark):
    t = dt.datetime(2026, 1, 1)
    df = board(
        spark,
        [
            ("T3", "003", "ZU", "Zuri", None, "fresh", t, "x"),
            ("T1", "001", "ZU", "Zuri", 2, "fresh", t, "x"),
            ("T2", "002", None, None, 1, "stale", t, "x"),
            ("T0", "000", "BL", "Blue", 1, "fresh", t, "x"),
        ],
    )
    assert [r["train_id"] for r in reports.current_trains(df).collect()] == ["T0", "T1", "T3", "T2"]


def test_kpis_and_summary(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(f"T{i}", None, "ZU", "Zuri", 1, "stale" if i == 0 else "fresh", t, "x") for i in range(16)]
    rows.append(("U1", None, "UNASSIGNED", "Unassigned / Non-Revenue", None, "stale", t, "x"))
    df = board(spark, rows)
    k = reports.board_kpis(df).first()
    assert (k["active_trains"], k["stale_trains"], k["lines_active"], k["unassigned_trains"]) == (17, 2, 1, 1)
    summary = {r["line_code"]: r["stale_pct"] for r in reports.line_summary(df).collect()}
    assert summary["ZU"] == "6.2%"
    empty = reports.board_kpis(board(spark, [])).first()
    assert tuple(empty) == (0, 0, 0.0, 0, 0)


def test_freshness_summary_empty_and_rounding(spark):
    as_of = dt.datetime(2026, 1, 1, 0, 1, 0)
    df = board(
        spark,
        [
            ("T1", None, "ZU", "Zuri", 1, "fresh", as_of - dt.timedelta(seconds=8.5), "x"),
            ("T2", None, "ZU", "Zuri", 1, "stale", as_of - dt.timedelta(seconds=90), "x"),
        ],
    )
    s = reports.freshness_summary(df, as_of).first()
    assert (s["board_rows"], s["fresh_rows"], s["stale_rows"], s["p50_seconds"], s["latest_lag_seconds"]) == (2, 1, 1, 9, 9)
    e = reports.freshness_summary(board(spark, []), as_of).first()
    assert tuple(e) == (0, 0, 0, -1, -1, -1)


def test_sample_percentiles_nearest_rank(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [("r", t + dt.timedelta(seconds=30 * i), 1, 1, 1, 1, 0, p, p) for i, p in enumerate([5, -1, None, 9, 7])]
    rows.append(rows[-1])  # a sample captured twice counts once
    schema = (
        "run_id string, captured_at timestamp, bronze_rows bigint, silver_rows bigint, line_history_rows bigint, "
        "feed_history_rows bigint, lag_seconds int, p50_seconds int, p95_seconds int"
    )
    df = spark.createDataFrame(rows, schema)
    r = metrics.sample_percentiles(df).first()
    assert (r["samples"], r["freshness_p50_seconds"], r["freshness_p95_seconds"]) == (5, 7, 9)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_board_plan_has_no_python_udf_or_cartesian_product(spark):
    feed = MessageFeed(spark, data_folder("sf0.001"), as_of=dt.datetime(2026, 3, 2, 11, 0))
    plan = _plan(feed.board)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # No unpartitioned window or sort: nothing is gathered into a single partition.
    assert "SinglePartition" not in plan
    # The latest event per train is an aggregation with a partial step in each task, not a window over all rows.
    latest = _plan(feed.latest)
    assert "partial_max" in latest and "Window" not in latest
