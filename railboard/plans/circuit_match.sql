-- Route row each board train is placed on: exact match on line, track equal
-- to direction and circuit at the lowest sequence, else any track of the
-- line at the lowest (track, sequence); never for a NULL direction.  DuckDB SQL.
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
events AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY event_hash
        ORDER BY record_index ASC NULLS FIRST, car_count ASC NULLS FIRST, service_type ASC NULLS FIRST) = 1
),
latest AS (
    SELECT * FROM events
    WHERE validation_error IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_id
        ORDER BY fetched_at DESC, ingestion_batch_id DESC, record_index DESC NULLS LAST, event_hash DESC) = 1
),
as_of AS (
    SELECT max(fetched_at) AS as_of FROM decoded_ok
),
rm AS (
    SELECT CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
    FROM reference_messages
),
snap_fields AS (
    SELECT
        j ->> 'source_name' AS source_name,
        j ->> 'ingestion_batch_id' AS batch_id,
        j ->> 'fetched_at' AS ft,
        j -> 'response_body' AS body
    FROM rm
    WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
snapshots_all AS (
    SELECT source_name, batch_id, body,
        CASE WHEN regexp_full_match(ft, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(ft, '(Z|[+-]\d{2}:\d{2})$') THEN ft ELSE ft || 'Z' END AS TIMESTAMPTZ))
        END AS fetched_at
    FROM snap_fields
    WHERE batch_id IS NOT NULL
      AND source_name IN ('lines', 'stations', 'standard_routes')
      AND body IS NOT NULL AND json_type(body) <> 'NULL'
),
snapshots AS (
    SELECT source_name, batch_id, min(fetched_at) AS fetched_at, any_value(body) AS body
    FROM snapshots_all
    WHERE fetched_at IS NOT NULL
    GROUP BY source_name, batch_id
),
station_elements AS (
    SELECT fetched_at, batch_id,
        unnest(json_extract(body, '$.Stations[*]')) AS e,
        generate_subscripts(json_extract(body, '$.Stations[*]'), 1) AS idx
    FROM snapshots WHERE source_name = 'stations'
),
stations AS (
    SELECT e ->> 'Code' AS station_code, e ->> 'Name' AS station_name
    FROM station_elements
    WHERE e ->> 'Code' IS NOT NULL AND e ->> 'Name' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e ->> 'Code' ORDER BY fetched_at DESC, batch_id DESC, idx DESC) = 1
),
line_elements AS (
    SELECT fetched_at, batch_id,
        unnest(json_extract(body, '$.Lines[*]')) AS e,
        generate_subscripts(json_extract(body, '$.Lines[*]'), 1) AS idx
    FROM snapshots WHERE source_name = 'lines'
),
lines AS (
    SELECT e ->> 'LineCode' AS line_code, e ->> 'DisplayName' AS display_name,
           e ->> 'StartStationCode' AS start_code, e ->> 'EndStationCode' AS end_code
    FROM line_elements
    WHERE e ->> 'LineCode' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e ->> 'LineCode' ORDER BY fetched_at DESC, batch_id DESC, idx DESC) = 1
),
newest_routes AS (
    SELECT * FROM snapshots WHERE source_name = 'standard_routes'
    ORDER BY fetched_at DESC, batch_id DESC LIMIT 1
),
route_list AS (
    SELECT batch_id,
        unnest(json_extract(body, '$.StandardRoutes[*]')) AS route,
        generate_subscripts(json_extract(body, '$.StandardRoutes[*]'), 1) AS ri
    FROM newest_routes
),
circuit_list AS (
    SELECT ri, route ->> 'LineCode' AS line_code,
        CASE WHEN regexp_full_match(route ->> 'TrackNum', '-?[0-9]+') THEN TRY_CAST(route ->> 'TrackNum' AS INTEGER) END AS track_num,
        unnest(json_extract(route, '$.TrackCircuits[*]')) AS c,
        generate_subscripts(json_extract(route, '$.TrackCircuits[*]'), 1) AS ci
    FROM route_list
),
routes AS (
    SELECT line_code, track_num, seq_num, circuit_id, station_code FROM (
        SELECT line_code, track_num, ri, ci,
            CASE WHEN regexp_full_match(c ->> 'SeqNum', '-?[0-9]+') THEN TRY_CAST(c ->> 'SeqNum' AS INTEGER) END AS seq_num,
            CASE WHEN regexp_full_match(c ->> 'CircuitId', '-?[0-9]+') THEN TRY_CAST(c ->> 'CircuitId' AS INTEGER) END AS circuit_id,
            c ->> 'StationCode' AS station_code
        FROM circuit_list
    )
    WHERE line_code IS NOT NULL AND track_num IS NOT NULL AND seq_num IS NOT NULL AND circuit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_code, track_num, seq_num, circuit_id ORDER BY ri DESC, ci DESC) = 1
),
neighbours AS (
    SELECT r.*,
        (SELECT s.station_code FROM routes s
          WHERE s.line_code = r.line_code AND s.track_num = r.track_num
            AND s.station_code IS NOT NULL AND s.seq_num <= r.seq_num
          ORDER BY s.seq_num DESC, s.circuit_id DESC LIMIT 1) AS prev_code,
        (SELECT s.station_code FROM routes s
          WHERE s.line_code = r.line_code AND s.track_num = r.track_num
            AND s.station_code IS NOT NULL AND s.seq_num > r.seq_num
          ORDER BY s.seq_num ASC, s.circuit_id ASC LIMIT 1) AS next_code
    FROM routes r
),
placed AS (
    SELECT l.train_id, l.direction_num,
        (SELECT struct_pack(track_num := n.track_num, seq_num := n.seq_num, circuit_id := n.circuit_id, station_code := n.station_code)
           FROM neighbours n
          WHERE n.line_code = nullif(l.line_code, '') AND n.track_num = l.direction_num AND n.circuit_id = l.circuit_id
          ORDER BY n.seq_num LIMIT 1) AS exact_match,
        (SELECT struct_pack(track_num := n.track_num, seq_num := n.seq_num, circuit_id := n.circuit_id, station_code := n.station_code)
           FROM neighbours n
          WHERE n.line_code = nullif(l.line_code, '') AND n.circuit_id = l.circuit_id
          ORDER BY n.track_num, n.seq_num LIMIT 1) AS fallback_match
    FROM latest l
),
chosen AS (
    SELECT train_id,
        CASE WHEN exact_match IS NOT NULL THEN 'exact' WHEN direction_num IS NOT NULL AND fallback_match IS NOT NULL THEN 'fallback' END AS match_kind,
        CASE WHEN exact_match IS NOT NULL THEN exact_match WHEN direction_num IS NOT NULL THEN fallback_match END AS m
    FROM placed
)
SELECT train_id, match_kind, m.track_num AS track_num, m.seq_num AS seq_num, m.circuit_id AS circuit_id, m.station_code AS station_code
FROM chosen
