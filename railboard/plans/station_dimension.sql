-- Stations folded over every stations poll, oldest first: the last occurrence
-- of each code wins, NULL fields included.  DuckDB SQL over reference_polls.
WITH snapshots AS (
    SELECT source_name, ingestion_batch_id, min(fetched_at) AS fetched_at, any_value(payload) AS payload
    FROM reference_polls
    GROUP BY source_name, ingestion_batch_id
),
elements AS (
    SELECT fetched_at, ingestion_batch_id,
        unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Stations[*]')) AS e,
        generate_subscripts(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Stations[*]'), 1) AS idx
    FROM snapshots WHERE source_name = 'stations'
)
SELECT e ->> 'Code' AS station_code, e ->> 'Name' AS station_name,
       TRY_CAST(e ->> 'Lat' AS DOUBLE) AS lat, TRY_CAST(e ->> 'Lon' AS DOUBLE) AS lon,
       e ->> 'LineCode1' AS line_code_1, e ->> 'LineCode2' AS line_code_2,
       e ->> 'LineCode3' AS line_code_3, e ->> 'LineCode4' AS line_code_4,
       e ->> 'StationTogether1' AS station_together_1, e ->> 'StationTogether2' AS station_together_2,
       ingestion_batch_id AS source_batch_id
FROM elements
WHERE e ->> 'Code' IS NOT NULL AND e ->> 'Name' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e ->> 'Code' ORDER BY fetched_at DESC, ingestion_batch_id DESC, idx DESC) = 1
