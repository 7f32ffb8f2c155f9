WITH maps_raw AS (
  SELECT id AS job_ref, data, json_array_length(data) AS n
  FROM batch_ledger WHERE type = 'sort_map' AND json_type(data) = 'ARRAY'
),
elems AS (
  SELECT job_ref, i::INT AS pos, json_extract(data, '$[' || i || ']') AS el
  FROM (SELECT job_ref, data, unnest(range(0, n::BIGINT)) AS i FROM maps_raw)
),
typed AS (
  SELECT job_ref, pos, json_extract_string(el, '$.numeration') AS numeration,
         CASE WHEN json_type(el, '$.port') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(el, '$.port') AS BIGINT)
              WHEN json_type(el, '$.port') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(el, '$.port'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(el, '$.port') AS BIGINT)
         END AS p
  FROM elems
),
maps AS (
  SELECT job_ref, pos, substr(numeration, 1, 3) AS numeration, p::INT AS port
  FROM typed
  WHERE job_ref NOT IN (SELECT job_ref FROM typed
                        WHERE numeration IS NULL OR p IS NULL
                           OR p NOT BETWEEN -2147483648 AND 2147483647)
)
SELECT 'parcel_updates' AS table_name, 'not_null' AS rule, job_ref AS ref, c AS column_name, count(*)::BIGINT AS n
FROM (SELECT job_ref, unnest([CASE WHEN seq IS NULL THEN 'seq' END, CASE WHEN serial_number IS NULL THEN 'serial_number' END,
                              CASE WHEN logistics_point_id IS NULL THEN 'logistics_point_id' END,
                              CASE WHEN logistics_point_name IS NULL THEN 'logistics_point_name' END,
                              CASE WHEN updated_at IS NULL THEN 'updated_at' END]) AS c FROM parcel_updates)
WHERE c IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'parcel_updates', 'duplicate_key', job_ref, NULL, count(*)::BIGINT
FROM (SELECT job_ref, seq FROM parcel_updates GROUP BY ALL HAVING count(*) > 1) GROUP BY job_ref
UNION ALL
SELECT 'parcel_updates', 'unknown_batch', job_ref, NULL, count(*)::BIGINT FROM parcel_updates
WHERE job_ref NOT IN (SELECT id FROM batch_ledger WHERE type = 'ingest') GROUP BY job_ref
UNION ALL
SELECT 'batch_ledger', 'job_type', id, NULL, 1::BIGINT FROM batch_ledger WHERE type IS NULL OR type NOT IN ('ingest', 'sort_map')
UNION ALL
SELECT 'batch_ledger', 'bad_port', job_ref, NULL, count(*)::BIGINT FROM typed WHERE p IS NULL OR p NOT BETWEEN -2147483648 AND 2147483647 GROUP BY job_ref
UNION ALL
SELECT 'batch_ledger', 'bad_payload', id, NULL, 1::BIGINT FROM batch_ledger WHERE type = 'sort_map' AND coalesce(json_type(data) <> 'ARRAY', true)
UNION ALL
SELECT 'batch_runs', 'unknown_run', job_ref, NULL, 1::BIGINT FROM batch_runs
WHERE job_ref NOT IN (SELECT id FROM batch_ledger WHERE type = 'ingest') OR map_ref NOT IN (SELECT DISTINCT job_ref FROM maps)
