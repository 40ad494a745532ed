"""Alerts on the stream of positions: when a metric was above its threshold, from the first such minute to the last.

Every minute between the first and the last arrival is judged, also those in which nothing arrived, by what had
arrived before its end. Work in one task grows with the number of minutes (half a million a year), not of messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railboard.functions import rules
from railboard.operators.asof import with_previous, with_running_max
from railboard.operators.board import as_of_column, max_instant_micros
from railboard.operators.health import count_if
from railboard.operators.service import seconds_apart

# Seconds behind, then shares of records, records and trains.
THRESHOLDS = {"feed_lag": 60.0, "invalid_rate": 0.05, "duplicate_rate": 0.05, "stale_share": 0.5}
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def _minutes(arrivals: DataFrame) -> DataFrame:
    """Every minute from the first arrival to the last, made day by day."""
    span = arrivals.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    days = span.select("*", F.explode(F.sequence(F.date_trunc("day", "first"), F.date_trunc("day", "last"), F.lit(DAY))).alias("day"))
    start, end = F.greatest("first", "day"), F.least(F.col("last"), F.col("day") + (DAY - MINUTE))
    return days.select(F.explode(F.sequence(start, end, F.lit(MINUTE))).alias("minute"))


def _train_changes(valid: DataFrame, stale_after_seconds: float) -> DataFrame:
    """By how many the known and the fresh trains grow or shrink at each minute."""
    newest = valid.groupBy("train_id", "minute").agg(F.max("fetched_at").alias("newest"))
    seen = with_previous(with_running_max(newest, ["train_id"], "minute", "newest"), ["train_id"], ["minute"])

    def stale_from(time: Column) -> Column:
        """The first minute at whose end a train last fetched at ``time`` is stale."""
        micros = F.lit(int((60 - stale_after_seconds) * 1_000_000))
        return F.date_trunc("minute", F.timestamp_micros(F.unix_micros(time) - micros)) + MINUTE

    # A train that is still fresh from its reports before only stays so for longer.
    spells = seen.select(
        "minute",
        F.col("previous").isNull().cast("int").alias("known"),
        F.greatest(F.col("minute"), stale_from(F.col("previous.newest"))).alias("start"),
        stale_from(F.col("newest")).alias("end"),
    )
    fresh = spells.where(F.col("start") < F.col("end"))
    changes = (
        spells.select("minute", "known", F.lit(0).alias("fresh"))
        .union(fresh.select("start", F.lit(0), F.lit(1)))
        .union(fresh.select("end", F.lit(0), F.lit(-1)))
    )
    return changes.groupBy("minute").agg(F.sum("known").alias("known"), F.sum("fresh").alias("fresh"))


def stream_metrics(decoded: DataFrame, stale_after_seconds: float = rules.STALE_AFTER_SECONDS) -> DataFrame:
    """Per minute: the feed's lag in seconds and the shares of invalid and duplicate records and of stale trains.

    ``decoded`` are position messages, stored, as they are read several times. Shares of nothing are 0.
    """
    arrivals = decoded.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "ingestion_batch_id",
        "record_index",
        "fetched_at",
        "train_id",
        rules.validation_error(F.col("train_id"), F.col("circuit_id")).isNull().alias("is_valid"),
        F.date_trunc("minute", "broker_ts").alias("minute"),
    )
    counts = arrivals.groupBy("minute").agg(
        F.count("*").alias("rows"), count_if(~F.col("is_valid")).alias("invalid"), F.max("fetched_at").alias("newest")
    )
    firsts = arrivals.groupBy("ingestion_batch_id", "record_index").agg(F.min("minute").alias("minute"))
    firsts = firsts.groupBy("minute").agg(F.count("*").alias("firsts"))
    changes = _train_changes(arrivals.where("is_valid"), stale_after_seconds)
    figures = _minutes(arrivals).join(counts, "minute", "left").join(firsts, "minute", "left").join(changes, "minute", "left")
    so_far = Window.orderBy("minute")
    known, fresh = F.sum("known").over(so_far), F.sum("fresh").over(so_far)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return figures.select(
        "minute",
        seconds_apart(F.col("minute") + MINUTE, F.max("newest").over(so_far)).alias("feed_lag"),
        share(F.col("invalid"), F.col("rows")).alias("invalid_rate"),
        share(F.col("rows") - F.coalesce("firsts", F.lit(0)), F.col("rows")).alias("duplicate_rate"),
        share(known - F.coalesce(fresh, F.lit(0)), known).alias("stale_share"),
    )


def alerts(metrics: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    """One row per longest run of minutes with a metric above its threshold; ``ended_at`` is NULL while it lasts.

    ``metrics`` has a row for each minute, and is read twice.
    """
    last = as_of_column(max_instant_micros(metrics, "minute"))
    values = metrics.unpivot("minute", list(thresholds), "metric", "value")
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    high = values.where(F.col("value") > limit[F.col("metric")])
    # Minutes in a row keep their distance to their rank.
    rank = F.row_number().over(Window.partitionBy("metric").orderBy("minute"))
    runs = high.withColumn("run", F.unix_seconds("minute") / 60 - rank)
    return runs.groupBy("metric", "run").agg(
        F.min("minute").alias("started_at"),
        F.when(F.max("minute") < last, F.max("minute") + MINUTE).alias("ended_at"),
        F.max("value").alias("peak_value"),
    ).drop("run")
