-- Per benchmark run: counter growth from first to last sample, elapsed
-- seconds, events stored per second and the last lag.  DuckDB SQL.
WITH samples AS (SELECT DISTINCT * FROM metric_samples),
ends AS (
    SELECT run_id,
        arg_min(struct_pack(t := captured_at, b := bronze_rows, s := silver_rows, l := line_history_rows, f := feed_history_rows, g := lag_seconds), captured_at) AS first_s,
        arg_max(struct_pack(t := captured_at, b := bronze_rows, s := silver_rows, l := line_history_rows, f := feed_history_rows, g := lag_seconds), captured_at) AS last_s
    FROM samples GROUP BY run_id
)
SELECT run_id,
    (epoch_us(last_s.t) - epoch_us(first_s.t)) / 1e6 AS elapsed_seconds,
    last_s.b - first_s.b AS bronze_delta,
    last_s.s - first_s.s AS silver_delta,
    last_s.l - first_s.l AS line_history_delta,
    last_s.f - first_s.f AS feed_history_delta,
    CASE WHEN epoch_us(last_s.t) <> epoch_us(first_s.t)
         THEN (last_s.s - first_s.s) / ((epoch_us(last_s.t) - epoch_us(first_s.t)) / 1e6) END AS silver_per_second,
    last_s.g AS end_lag_seconds
FROM ends
