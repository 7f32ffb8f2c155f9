WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
),
newest_rows AS (
  SELECT job_ref, serial_number, code AS numeration, updated_at, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY job_ref, serial_number
                                     ORDER BY updated_at DESC, seq DESC) AS rn
        FROM valid)
  WHERE rn = 1
),
maps_raw AS (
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
),
runs AS (
  SELECT job_ref, run_at, map_ref, row_number() OVER (ORDER BY job_ref) AS ord FROM batch_runs
),
newest_next AS (
  SELECT *, lead(job_ref) OVER (PARTITION BY serial_number ORDER BY job_ref) AS next_job_ref FROM newest_rows
),
hist AS (
  SELECT r.job_ref, r.map_ref, m.pos, k.serial_number, m.port, r.ord
  FROM runs r
  JOIN newest_next k ON k.job_ref <= r.job_ref AND (k.next_job_ref IS NULL OR r.job_ref < k.next_job_ref)
  JOIN maps m ON m.job_ref = r.map_ref AND m.numeration = k.numeration
),
req AS (
  SELECT b.*, (SELECT max(ord) FROM runs r WHERE r.run_at <= b.created_at) AS r_ord FROM barcode_scans b
),
req2 AS (
  SELECT q.*, r.run_at AS r_at, (q.r_ord IS NULL OR q.created_at > r.run_at + INTERVAL 80 MINUTE) AS is_stale
  FROM req q LEFT JOIN runs r ON r.ord = q.r_ord
),
keys AS (SELECT DISTINCT serial_number, r_ord FROM req2 WHERE NOT is_stale),
served AS (
  SELECT k.serial_number, k.r_ord, arg_max(h.port, (h.job_ref, h.pos)) AS port
  FROM keys k JOIN hist h ON h.serial_number = k.serial_number AND h.ord <= k.r_ord GROUP BY ALL
),
answers AS (
  SELECT q.request_id, q.serial_number, q.created_at,
         CASE WHEN NOT q.is_stale AND s.port <> 0 THEN s.port END AS port,
         CASE WHEN q.is_stale THEN 'stale' WHEN s.port IS NULL OR s.port = 0 THEN 'not_found' ELSE 'ok' END AS status
  FROM req2 q LEFT JOIN served s ON s.serial_number = q.serial_number AND s.r_ord = q.r_ord
)
SELECT request_id, serial_number, port, created_at FROM answers WHERE status = 'ok'
