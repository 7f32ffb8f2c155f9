WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
),
windows AS (
  SELECT id AS window_id, CASE WHEN regexp_matches(json_extract_string(data, '$.dateFrom'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateFrom'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateFrom') ELSE json_extract_string(data, '$.dateFrom') || 'Z' END AS TIMESTAMPTZ) END AS date_from,
         CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateTo') ELSE json_extract_string(data, '$.dateTo') || 'Z' END AS TIMESTAMPTZ) END AS date_to
  FROM batch_ledger WHERE type = 'ingest'
)
SELECT w.window_id, v.job_ref, v.seq, v.updated_at FROM valid v JOIN windows w ON v.updated_at >= w.date_from AND v.updated_at <= w.date_to
