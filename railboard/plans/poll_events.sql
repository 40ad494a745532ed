-- Position events of the direct-poll path: every element of each poll's
-- TrainPositions array, event hash, validity, one row per hash (lowest record
-- index wins).  DuckDB SQL over position_polls.
WITH polls AS (
    SELECT ingestion_batch_id, timezone('UTC', fetched_at) AS fetched_at,
           CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS body
    FROM position_polls
),
elements AS (
    SELECT ingestion_batch_id, fetched_at,
        unnest(json_extract(body, '$.TrainPositions[*]')) AS r,
        generate_subscripts(json_extract(body, '$.TrainPositions[*]'), 1) - 1 AS record_index
    FROM polls
    WHERE json_type(body -> 'TrainPositions') = 'ARRAY'
),
decoded_ok AS (
    SELECT
        ingestion_batch_id,
        fetched_at,
        CAST(record_index AS INTEGER) AS record_index,
        r ->> 'TrainId' AS train_id,
        r ->> 'TrainNumber' AS train_number,
        CASE WHEN regexp_full_match(r ->> 'CarCount', '-?[0-9]+') THEN TRY_CAST(r ->> 'CarCount' AS INTEGER) END AS car_count,
        CASE WHEN regexp_full_match(r ->> 'DirectionNum', '-?[0-9]+') THEN TRY_CAST(r ->> 'DirectionNum' AS INTEGER) END AS direction_num,
        CASE WHEN regexp_full_match(r ->> 'CircuitId', '-?[0-9]+') THEN TRY_CAST(r ->> 'CircuitId' AS INTEGER) END AS circuit_id,
        r ->> 'DestinationStationCode' AS destination_station_code,
        r ->> 'LineCode' AS line_code,
        CASE WHEN regexp_full_match(r ->> 'SecondsAtLocation', '-?[0-9]+') THEN TRY_CAST(r ->> 'SecondsAtLocation' AS INTEGER) END AS seconds_at_location,
        r ->> 'ServiceType' AS service_type
    FROM elements
),
candidates AS (
    SELECT *,
        sha256(CAST(json_array(ingestion_batch_id, train_id, train_number, line_code, direction_num,
                               circuit_id, destination_station_code, seconds_at_location) AS VARCHAR)) AS event_hash,
        CASE WHEN train_id IS NULL OR train_id = '' THEN 'missing TrainId'
             WHEN circuit_id IS NULL THEN 'missing CircuitId' END AS validation_error
    FROM decoded_ok
),
events AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY event_hash
        ORDER BY record_index ASC NULLS FIRST, car_count ASC NULLS FIRST, service_type ASC NULLS FIRST) = 1
)
SELECT event_hash, ingestion_batch_id, fetched_at, record_index, train_id, train_number, line_code,
       direction_num, circuit_id, destination_station_code, seconds_at_location, service_type, car_count,
       validation_error IS NULL AS is_valid, validation_error
FROM events
