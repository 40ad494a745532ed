"""Answers of the API's data routes, read from stored tables.

A refresh stores the board, feed health and both histories with one commit. The routes read the tables of one
commit, so their answers fit together, and messages that arrive later change nothing until the next refresh.
The tables may also be those that a streaming job keeps.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railboard.operators import reports
from railboard.plans import gold_views, refresh
from railboard.plans.feeds import MessageFeed
from railboard.plans.warehouse import Load, Snapshot, Warehouse
from railboard.session import new_run_dir

_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def store_served_tables(spark: SparkSession, folder: str, warehouse_root: str, as_of=None) -> Snapshot:
    """Build the served tables from the landed messages and commit them together."""
    load = Load(Warehouse(spark, warehouse_root), "serve", f"serve-{uuid.uuid4().hex}")
    for name, table in gold_views.served_tables(MessageFeed(spark, folder, as_of)).items():
        load.replace(table, name)
    load.commit()
    return load.warehouse.newest()


def responses(tables: Snapshot, n: int | None = reports.DEFAULT_HISTORY_LIMIT) -> DataFrame:
    """One row per row of each route's response: ``route``, ``position`` from 0 and the row as a JSON object.

    The histories give their newest ``n`` rows.
    """
    board, health = tables.table(refresh.BOARD), tables.table(refresh.FEED_HEALTH)
    lines, feeds = (refresh.history_table(tables, name) for name in (refresh.LINE_HISTORY, refresh.FEED_HISTORY))
    answers = [
        ("/trains/current", reports.current_trains(board), reports.BOARD_ORDER),
        ("/routes/reliability", reports.route_reliability(board), reports.LINE_ORDER),
        ("/feed-health", reports.feed_health_report(health), reports.FEED_ORDER),
        ("/history/line-activity", reports.recent_line_activity(lines, n), reports.LINE_HISTORY_ORDER),
        ("/history/feed-health", reports.recent_feed_health(feeds, n), reports.FEED_HISTORY_ORDER),
    ]
    return reduce(DataFrame.unionByName, [_response(*answer) for answer in answers])


def _response(route: str, rows: DataFrame, order: list[str]) -> DataFrame:
    # One client reads a response in order, so it is numbered in one piece.
    place = F.row_number().over(Window.partitionBy(F.lit(route)).orderBy(*reports.display_order(*order)))
    return rows.select(F.lit(route).alias("route"), (place - 1).alias("position"), F.to_json(F.struct(*rows.columns), _JSON).alias("body"))


def api_responses(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Refresh the served tables from a landing folder, then answer every data route from them."""
    return responses(store_served_tables(spark, folder, new_run_dir(spark, "served"), as_of))
