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
known AS (
  SELECT job_ref, serial_number, numeration, updated_at FROM newest_rows
  WHERE job_ref <= (SELECT job_ref FROM last_run)
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY job_ref DESC) = 1
)
SELECT (SELECT job_ref FROM last_run) AS job_ref, m.job_ref AS map_ref, m.pos, k.serial_number, m.port
FROM known k JOIN maps m ON m.job_ref = (SELECT map_ref FROM last_run) AND m.numeration = k.numeration
