-- Lines folded over every lines poll, oldest first: the last occurrence of
-- each code wins, NULL fields included.  DuckDB SQL over reference_polls.
WITH snapshots AS (
    SELECT source_name, ingestion_batch_id, min(fetched_at) AS fetched_at, any_value(payload) AS payload
    FROM reference_polls
    GROUP BY source_name, ingestion_batch_id
),
elements AS (
    SELECT fetched_at, ingestion_batch_id,
        unnest(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Lines[*]')) AS e,
        generate_subscripts(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Lines[*]'), 1) AS idx
    FROM snapshots WHERE source_name = 'lines'
)
SELECT e ->> 'LineCode' AS line_code, e ->> 'DisplayName' AS display_name,
       e ->> 'StartStationCode' AS start_station_code, e ->> 'EndStationCode' AS end_station_code,
       e ->> 'InternalDestination1' AS internal_destination_1, e ->> 'InternalDestination2' AS internal_destination_2,
       ingestion_batch_id AS source_batch_id
FROM elements
WHERE e ->> 'LineCode' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e ->> 'LineCode' ORDER BY fetched_at DESC, ingestion_batch_id DESC, idx DESC) = 1
