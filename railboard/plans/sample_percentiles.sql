-- Per benchmark run: distinct samples, nearest-rank P50 of sampled P50s and
-- P95 of sampled P95s over non-negative values, -1 when none.  DuckDB SQL.
WITH samples AS (SELECT DISTINCT * FROM metric_samples),
p50 AS (
    SELECT run_id, p50_seconds AS v,
        row_number() OVER (PARTITION BY run_id ORDER BY p50_seconds) AS k,
        count(*) OVER (PARTITION BY run_id) AS n
    FROM samples WHERE p50_seconds >= 0
),
p95 AS (
    SELECT run_id, p95_seconds AS v,
        row_number() OVER (PARTITION BY run_id ORDER BY p95_seconds) AS k,
        count(*) OVER (PARTITION BY run_id) AS n
    FROM samples WHERE p95_seconds >= 0
)
SELECT s.run_id, count(*) AS samples,
    coalesce((SELECT v FROM p50 WHERE p50.run_id = s.run_id AND k = greatest(ceil(0.5 * n), 1)), -1) AS freshness_p50_seconds,
    coalesce((SELECT v FROM p95 WHERE p95.run_id = s.run_id AND k = greatest(ceil(0.95 * n), 1)), -1) AS freshness_p95_seconds
FROM samples s
GROUP BY s.run_id
