-- Newest landed poll of each source by fetch time, then batch id; copies
-- count once.  DuckDB SQL over position_polls and reference_polls.
SELECT source_name, endpoint, request_params, fetched_at, ingestion_batch_id, response_status, payload
FROM (SELECT * FROM position_polls UNION ALL SELECT * FROM reference_polls)
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY fetched_at DESC, ingestion_batch_id DESC) = 1
