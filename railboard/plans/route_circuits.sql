-- Route circuits of the newest routes poll (whatever its status), one row per
-- key with the last array entry winning.  DuckDB SQL over reference_polls.
WITH newest AS (
    SELECT ingestion_batch_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM reference_polls WHERE source_name = 'standard_routes'
    ORDER BY fetched_at DESC, ingestion_batch_id DESC LIMIT 1
),
route_list AS (
    SELECT ingestion_batch_id,
        unnest(json_extract(body, '$.StandardRoutes[*]')) AS route,
        generate_subscripts(json_extract(body, '$.StandardRoutes[*]'), 1) AS ri
    FROM newest
),
circuit_list AS (
    SELECT ingestion_batch_id, ri, route ->> 'LineCode' AS line_code,
        CASE WHEN regexp_full_match(route ->> 'TrackNum', '-?[0-9]+') THEN TRY_CAST(route ->> 'TrackNum' AS INTEGER) END AS track_num,
        unnest(json_extract(route, '$.TrackCircuits[*]')) AS c,
        generate_subscripts(json_extract(route, '$.TrackCircuits[*]'), 1) AS ci
    FROM route_list
),
typed AS (
    SELECT ingestion_batch_id, ri, ci, line_code, track_num,
        CASE WHEN regexp_full_match(c ->> 'SeqNum', '-?[0-9]+') THEN TRY_CAST(c ->> 'SeqNum' AS INTEGER) END AS seq_num,
        CASE WHEN regexp_full_match(c ->> 'CircuitId', '-?[0-9]+') THEN TRY_CAST(c ->> 'CircuitId' AS INTEGER) END AS circuit_id,
        c ->> 'StationCode' AS station_code
    FROM circuit_list
)
SELECT line_code, track_num, seq_num, circuit_id, station_code, ingestion_batch_id AS source_batch_id
FROM typed
WHERE line_code IS NOT NULL AND track_num IS NOT NULL AND seq_num IS NOT NULL AND circuit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_code, track_num, seq_num, circuit_id ORDER BY ri DESC, ci DESC) = 1
