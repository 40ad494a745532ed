"""Backward as-of join: for each probe time, the latest right row at or before it.

Spark has no as-of join, and a plain window over each key would put a key's
whole history into one task.  This operator splits time into fixed buckets:

1. Probe rows and right rows are unioned and windowed per ``(key, bucket)``;
   ``last(..., ignorenulls)`` finds the latest right row earlier in the same
   bucket.  Each window partition holds one bucket of one key.
2. For probes that see no right row in their bucket, the value is carried in
   from earlier buckets: right rows are reduced to the last one per
   ``(key, bucket)`` and a window over a key's *buckets* (one row each, so its
   size is the time span divided by the bucket width, not the data volume)
   carries the last value forward.

Output has one row per probe row; no pairs are enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railboard.operators.board import as_of_column, max_instant_micros

DEFAULT_BUCKET_SECONDS = 3600


def asof_backward(
    probes: DataFrame,
    right: DataFrame,
    keys: list[str],
    probe_time: str,
    right_time: str,
    value: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach to each probe ``(keys, probe_time)`` the ``value`` of the newest right row
    with ``right_time <= probe_time`` for the same keys (NULL when there is none).

    ``right`` must hold at most one row per ``(keys, right_time)``; ``value`` is
    any column (typically a struct).  Probes carry only ``keys`` and
    ``probe_time``; the result is ``keys, probe_time, value``.
    """
    value_type = right.schema[value].dataType.simpleString()
    width = F.lit(int(bucket_seconds))

    def bucket(ts_col: str):
        return F.floor(F.unix_seconds(F.col(ts_col)) / width)

    p = probes.select(
        *keys,
        F.col(probe_time).alias("_t"),
        bucket(probe_time).alias("_b"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(value_type).alias("_v"),
    )
    r = right.select(
        *keys,
        F.col(right_time).alias("_t"),
        bucket(right_time).alias("_b"),
        F.lit(0).alias("_side"),
        F.col(value).alias("_v"),
    )

    # 1. Latest right row earlier in the same bucket (right sorts before probe on ties).
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t", "_side").rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = (
        p.unionByName(r)
        .select("*", F.last("_v", ignorenulls=True).over(in_bucket).alias("_within"))
        .where(F.col("_side") == 1)
    )

    # 2. Value carried into each bucket from earlier buckets.
    bucket_last = r.groupBy(*keys, "_b").agg(F.max_by("_v", "_t").alias("_last"))
    probe_buckets = p.select(*keys, "_b").distinct().select(*keys, "_b", F.lit(None).cast(value_type).alias("_last"))
    timeline = bucket_last.select(*keys, "_b", "_last").unionByName(probe_buckets)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        timeline.groupBy(*keys, "_b")
        .agg(F.first("_last", ignorenulls=True).alias("_last"))
        .select(*keys, "_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    )

    return within.join(carry, [*keys, "_b"], "left").select(
        *keys,
        F.col("_t").alias(probe_time),
        F.coalesce("_within", "_carry").alias(value),
    )


def times_since_first(rows: DataFrame, times: DataFrame, keys: list[str], row_time: str, time: str) -> DataFrame:
    """``keys`` and each of ``times`` (distinct, in column ``time``) from the first row of those keys on.

    Keys and times meet by month, so no task holds all times. A row with a date centuries away adds some
    thousand months, but no time that isn't in ``times``.
    """
    last = as_of_column(max_instant_micros(times, time))
    month = F.trunc(F.col(time), "month")
    first = rows.groupBy(*keys).agg(F.min(row_time).alias("_first")).where(F.col("_first") <= last)
    months = F.sequence(F.trunc("_first", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    spans = first.select(*keys, "_first", F.explode(months).alias("_month"))
    return spans.join(times.select(time, month.alias("_month")), "_month").where(F.col(time) >= F.col("_first")).select(*keys, time)


def with_previous(rows: DataFrame, keys: list[str], order: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` with ``previous``: the row before each one with the same keys, as a struct (NULL for the first).

    ``order`` starts with a time and must tell rows with equal keys apart. Rows are compared within one bucket of time; only
    the last row of each bucket is carried on to the next one that has rows, so a busy key is spread over tasks.
    """
    values = [c for c in rows.columns if c not in keys]
    bucket = F.floor(F.unix_seconds(order[0]) / F.lit(int(bucket_seconds)))
    placed = rows.select(*keys, bucket.alias("_b"), F.struct(*order, *[c for c in values if c not in order]).alias("_row"))
    last = placed.groupBy(*keys, "_b").agg(F.max_by("_row", F.struct(*[F.col(f"_row.{c}") for c in order])).alias("_last"))
    carried = last.select(*keys, "_b", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_carry"))
    within = F.lag("_row").over(Window.partitionBy(*keys, "_b").orderBy(*[F.col(f"_row.{c}") for c in order]))
    joined = placed.select("*", within.alias("_within")).join(carried, [*keys, "_b"])
    return joined.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], F.coalesce("_within", "_carry").alias("previous"))


def with_running_max(rows: DataFrame, keys: list[str], time: str, value: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``rows`` with ``value`` replaced by its greatest value so far for the same keys, in the order of ``time``.

    As in ``with_previous``, only the maximum of each bucket of time is carried on to later ones.
    """
    placed = rows.withColumn("_b", F.floor(F.unix_seconds(time) / F.lit(int(bucket_seconds))))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tops = placed.groupBy(*keys, "_b").agg(F.max(value).alias("_top"))
    carried = tops.select(*keys, "_b", F.max("_top").over(before).alias("_carry"))
    within = F.max(value).over(Window.partitionBy(*keys, "_b").orderBy(time))
    joined = placed.withColumn(value, within).join(carried, [*keys, "_b"])
    return joined.select(*[F.greatest(value, "_carry").alias(c) if c == value else F.col(c) for c in rows.columns])
