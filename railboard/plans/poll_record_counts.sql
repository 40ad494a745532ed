-- Length of each landed poll's record array for its source; NULL when absent
-- or not an array.  DuckDB SQL over position_polls and reference_polls.
WITH polls AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS body
    FROM (SELECT * FROM position_polls UNION ALL SELECT * FROM reference_polls)
),
arrays AS (
    SELECT *,
        CASE source_name
            WHEN 'train_positions' THEN body -> 'TrainPositions'
            WHEN 'standard_routes' THEN body -> 'StandardRoutes'
            WHEN 'stations' THEN body -> 'Stations'
            WHEN 'lines' THEN body -> 'Lines'
        END AS arr
    FROM polls
)
SELECT source_name, ingestion_batch_id, fetched_at, response_status,
       CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS INTEGER) END AS record_count
FROM arrays
