"""Pipeline metrics: table counts, ingest lag and benchmark-run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railboard.functions.times import round_half_away, seconds_between
from railboard.operators.board import as_of_column

SAMPLE_COUNTERS = ["bronze_rows", "silver_rows", "line_history_rows", "feed_history_rows"]


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per named table; an empty table counts 0.

    Each count is a global aggregate (partial counts per task, one small
    merge); the rows are unioned without collecting anything.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_lag(events: DataFrame, as_of) -> DataFrame:
    """Whole seconds from the newest event to ``as_of`` (halves away from zero); -1 without events."""
    lag = seconds_between(as_of_column(as_of), F.max("fetched_at"))
    return events.agg(F.coalesce(round_half_away(lag), F.lit(-1)).alias("lag_seconds"))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Benchmark samples with rows captured twice counted once."""
    return samples.dropDuplicates()


def _nearest_rank(samples: DataFrame, value: str, p: float, out: str) -> DataFrame:
    """Per run, the k-th smallest non-negative ``value`` with k = ceil(p * n), at least 1.

    Exact and distributed: samples are counted per (run, value) with a
    partial aggregation, and the running count is taken over each run's
    *distinct* values (a window whose size is the number of distinct values,
    not the number of samples).  The answer is the first value whose running
    count reaches k.
    """
    kept = samples.where(F.col(value) >= 0)
    counts = kept.groupBy("run_id", value).agg(F.count(F.lit(1)).alias("_c"))
    per_run = Window.partitionBy("run_id")
    upto = per_run.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        "run_id",
        value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(per_run).alias("_n"),
    )
    k = F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1))
    return ranked.where(F.col("_cum") >= k).groupBy("run_id").agg(F.min(value).cast("int").alias(out))


def sample_percentiles(samples: DataFrame) -> DataFrame:
    """Per run: distinct samples and nearest-rank P50 of P50s and P95 of P95s (-1 when none)."""
    distinct = distinct_samples(samples)
    runs = distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("samples"))
    p50 = _nearest_rank(distinct, "p50_seconds", 0.5, "freshness_p50_seconds")
    p95 = _nearest_rank(distinct, "p95_seconds", 0.95, "freshness_p95_seconds")
    return (
        runs.join(p50, "run_id", "left")
        .join(p95, "run_id", "left")
        .select(
            "run_id",
            "samples",
            F.coalesce("freshness_p50_seconds", F.lit(-1)).alias("freshness_p50_seconds"),
            F.coalesce("freshness_p95_seconds", F.lit(-1)).alias("freshness_p95_seconds"),
        )
    )


def ingest_throughput(samples: DataFrame) -> DataFrame:
    """Per run: counter growth from first to last sample, elapsed seconds and events per second."""
    fields = F.struct("captured_at", *SAMPLE_COUNTERS, "lag_seconds")
    per_run = distinct_samples(samples).groupBy("run_id").agg(
        F.min_by(fields, F.col("captured_at")).alias("first"),
        F.max_by(fields, F.col("captured_at")).alias("last"),
    )
    elapsed = seconds_between(F.col("last.captured_at"), F.col("first.captured_at"))
    deltas = [(F.col(f"last.{c}") - F.col(f"first.{c}")).alias(c.replace("_rows", "_delta")) for c in SAMPLE_COUNTERS]
    return per_run.select(
        "run_id",
        elapsed.alias("elapsed_seconds"),
        *deltas,
        F.try_divide(
            (F.col("last.silver_rows") - F.col("first.silver_rows")).cast("double"),
            F.when(elapsed != 0, elapsed),
        ).alias("silver_per_second"),
        F.col("last.lag_seconds").alias("end_lag_seconds"),
    )


def feed_quality(candidates: DataFrame) -> DataFrame:
    """Per UTC minute of fetch time: records, invalid records, duplicate copies and their rates.

    ``candidates`` are position-event candidates (one per decoded record,
    before dedup).  A duplicate is a candidate whose event hash already has
    another candidate; copies share a poll, so the count per (minute, hash) is
    exact.  Counting is two partial aggregations, never a per-minute list.
    """
    per_hash = candidates.groupBy(F.date_trunc("minute", "fetched_at").alias("window_start"), "event_hash").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(~F.col("is_valid")).alias("_invalid"),
    )
    per_minute = per_hash.groupBy("window_start").agg(
        F.sum("_n").alias("records"),
        F.sum("_invalid").alias("invalid_records"),
        F.sum(F.col("_n") - 1).alias("duplicate_records"),
    )
    return per_minute.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "records",
        "invalid_records",
        "duplicate_records",
        (F.col("invalid_records") / F.col("records")).alias("invalid_rate"),
        (F.col("duplicate_records") / F.col("records")).alias("duplicate_rate"),
    )
