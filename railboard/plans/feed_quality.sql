-- Per UTC minute of fetch time on the message path: records, invalid records,
-- duplicate copies (candidates beyond the first per event hash) and their
-- rates.  DuckDB SQL.
WITH pm AS (
    SELECT CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM position_messages
),
pm_fields AS (
    SELECT
        j ->> 'ingestion_batch_id' AS ingestion_batch_id,
        j ->> 'fetched_at' AS ft,
        j ->> 'record_index' AS ri,
        j -> 'record' AS r
    FROM pm
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
decoded AS (
    SELECT
        ingestion_batch_id,
        CASE WHEN regexp_full_match(ft, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(ft, '(Z|[+-]\d{2}:\d{2})$') THEN ft ELSE ft || 'Z' END AS TIMESTAMPTZ))
        END AS fetched_at,
        CASE WHEN regexp_full_match(ri, '-?[0-9]+') THEN TRY_CAST(ri AS INTEGER) END AS record_index,
        r ->> 'TrainId' AS train_id,
        r ->> 'TrainNumber' AS train_number,
        CASE WHEN regexp_full_match(r ->> 'CarCount', '-?[0-9]+') THEN TRY_CAST(r ->> 'CarCount' AS INTEGER) END AS car_count,
        CASE WHEN regexp_full_match(r ->> 'DirectionNum', '-?[0-9]+') THEN TRY_CAST(r ->> 'DirectionNum' AS INTEGER) END AS direction_num,
        CASE WHEN regexp_full_match(r ->> 'CircuitId', '-?[0-9]+') THEN TRY_CAST(r ->> 'CircuitId' AS INTEGER) END AS circuit_id,
        r ->> 'DestinationStationCode' AS destination_station_code,
        r ->> 'LineCode' AS line_code,
        CASE WHEN regexp_full_match(r ->> 'SecondsAtLocation', '-?[0-9]+') THEN TRY_CAST(r ->> 'SecondsAtLocation' AS INTEGER) END AS seconds_at_location,
        r ->> 'ServiceType' AS service_type
    FROM pm_fields
    WHERE ingestion_batch_id IS NOT NULL
),
decoded_ok AS (
    SELECT * FROM decoded WHERE fetched_at IS NOT NULL
),
candidates AS (
    SELECT *,
        sha256(CAST(json_array(ingestion_batch_id, train_id, train_number, line_code, direction_num,
                               circuit_id, destination_station_code, seconds_at_location) AS VARCHAR)) AS event_hash,
        CASE WHEN train_id IS NULL OR train_id = '' THEN 'missing TrainId'
             WHEN circuit_id IS NULL THEN 'missing CircuitId' END AS validation_error
    FROM decoded_ok
),
per_hash AS (
    SELECT date_trunc('minute', fetched_at) AS window_start, event_hash, count(*) AS n,
           count(*) FILTER (WHERE validation_error IS NOT NULL) AS invalid
    FROM candidates
    GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       sum(n) AS records, sum(invalid) AS invalid_records, sum(n - 1) AS duplicate_records,
       sum(invalid) / sum(n) AS invalid_rate, sum(n - 1) / sum(n) AS duplicate_rate
FROM per_hash
GROUP BY window_start
