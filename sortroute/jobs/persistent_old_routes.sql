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
last_run AS (SELECT * FROM runs WHERE job_ref = (SELECT max(job_ref) FROM runs)),
newest_next AS (
  SELECT *, lead(job_ref) OVER (PARTITION BY serial_number ORDER BY job_ref) AS next_job_ref FROM newest_rows
),
hist AS (
  SELECT r.job_ref, r.map_ref, m.pos, k.serial_number, m.port, r.ord
  FROM runs r
  JOIN newest_next k ON k.job_ref <= r.job_ref AND (k.next_job_ref IS NULL OR r.job_ref < k.next_job_ref)
  JOIN maps m ON m.job_ref = r.map_ref AND m.numeration = k.numeration
),
current_routes AS (
  SELECT serial_number, arg_max(port, (job_ref, pos)) AS port,
         max(job_ref) AS job_ref, arg_max(map_ref, (job_ref, pos)) AS map_ref
  FROM hist GROUP BY serial_number
),
rw AS (
  SELECT newest_rows.*, r.ord FROM newest_rows JOIN runs r USING (job_ref)
),
rng AS (
  SELECT *, lead(ord) OVER (PARTITION BY serial_number ORDER BY ord) AS nxt FROM rw
),
snap AS (
  SELECT r2.job_ref, g.serial_number, g.numeration, g.updated_at, r2.ord
  FROM rng g JOIN runs r2 ON r2.ord >= g.ord AND (g.nxt IS NULL OR r2.ord < g.nxt)
  WHERE r2.ord = g.ord
     OR (g.updated_at >= r2.run_at - INTERVAL 21 DAY
         AND NOT EXISTS (SELECT 1 FROM barcode_scans s
                         WHERE s.serial_number = g.serial_number
                           AND s.created_at >= r2.run_at - INTERVAL 7 DAY
                           AND s.created_at <= r2.run_at))
),
win AS (
  SELECT job_ref AS map_ref, numeration, arg_max(port, pos) AS port, max(pos) AS pos FROM maps GROUP BY ALL
),
active AS (
  SELECT s.serial_number, w.port, w.pos FROM snap s
  JOIN win w ON w.map_ref = (SELECT map_ref FROM last_run) AND w.numeration = s.numeration
  WHERE s.job_ref = (SELECT job_ref FROM last_run)
)
SELECT c.serial_number, c.port, c.job_ref, c.serial_number IN (SELECT serial_number FROM active) AS in_active
FROM current_routes c WHERE c.job_ref < (SELECT job_ref FROM last_run)
