WITH okp AS (
  SELECT * FROM feed_pages WHERE http_status BETWEEN 200 AND 299 AND json_type(body) = 'ARRAY'
),
recs AS (
  SELECT page_id, job_ref, page_no, i::INT AS position, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT *, unnest(range(0, json_array_length(body)::BIGINT)) AS i FROM okp)
),
typed AS (
  SELECT page_id, job_ref, page_no, position,
         CASE WHEN json_type(el, '$.serialNumber') = 'VARCHAR' THEN json_extract_string(el, '$.serialNumber') END AS serial_number,
         CASE WHEN json_type(el, '$.logisticsPointId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(el, '$.logisticsPointId') AS INTEGER) END AS logistics_point_id,
         CASE WHEN json_type(el, '$.logisticsPointName') = 'VARCHAR' THEN json_extract_string(el, '$.logisticsPointName') END AS logistics_point_name,
         CASE WHEN json_type(el, '$.updatedAt') = 'VARCHAR' THEN json_extract_string(el, '$.updatedAt') END AS updated_at_text
  FROM recs
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(updated_at_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(updated_at_text, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN updated_at_text ELSE updated_at_text || 'Z' END AS TIMESTAMPTZ) END AS updated_at FROM typed
),
verdict AS (
  SELECT f.job_ref,
         f.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest') AS registered,
         sum(CASE WHEN f.http_status BETWEEN 200 AND 299 AND json_type(f.body) = 'ARRAY' THEN 1 ELSE 0 END) AS ok_responses,
         sum(CASE WHEN f.http_status BETWEEN 200 AND 299 AND json_type(f.body) = 'ARRAY' THEN 0 ELSE 1 END) AS failed_attempts,
         (SELECT count(*) FROM parsed p WHERE p.job_ref = f.job_ref AND (p.serial_number IS NULL OR p.logistics_point_id IS NULL OR p.logistics_point_name IS NULL OR p.updated_at IS NULL)) AS bad_records
  FROM feed_pages f GROUP BY f.job_ref
),
valid0 AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
),
maps_raw AS (
  SELECT id AS job_ref, data, json_array_length(data) AS n
  FROM batch_ledger WHERE type = 'sort_map' AND json_type(data) = 'ARRAY'
),
elems AS (
  SELECT job_ref, i::INT AS pos, json_extract(data, '$[' || i || ']') AS el
  FROM (SELECT job_ref, data, unnest(range(0, n::BIGINT)) AS i FROM maps_raw)
),
mtyped AS (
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
  FROM mtyped
  WHERE job_ref NOT IN (SELECT job_ref FROM mtyped
                        WHERE numeration IS NULL OR p IS NULL
                           OR p NOT BETWEEN -2147483648 AND 2147483647)
),
unrun AS (SELECT id FROM batch_ledger WHERE type = 'ingest' AND id NOT IN (SELECT job_ref FROM batch_runs)),
stop AS (SELECT min(u.id) AS id FROM unrun u JOIN verdict v ON v.job_ref = u.id WHERE v.registered AND v.ok_responses = 0),
added AS (
  SELECT id AS job_ref, TIMESTAMPTZ '2026-04-01 00:30:00+00' AS run_at, (SELECT max(job_ref) FROM maps) AS map_ref
  FROM unrun WHERE (id < (SELECT id FROM stop) OR (SELECT id FROM stop) IS NULL) 
),
landed AS (
  SELECT job_ref, (row_number() OVER (PARTITION BY job_ref ORDER BY page_no, page_id, position) - 1)::BIGINT AS seq,
         serial_number, logistics_point_id, logistics_point_name, updated_at, substr(logistics_point_name, 1, 3) AS code
  FROM parsed WHERE job_ref IN (SELECT job_ref FROM verdict WHERE registered AND ok_responses > 0 AND bad_records = 0)
),
valid AS (SELECT * FROM valid0 UNION ALL SELECT * FROM landed WHERE job_ref IN (SELECT job_ref FROM added)),
newest_rows AS (
  SELECT job_ref, serial_number, code AS numeration, updated_at, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY job_ref, serial_number
                                     ORDER BY updated_at DESC, seq DESC) AS rn
        FROM valid)
  WHERE rn = 1
),
runs AS (
  SELECT job_ref, run_at, map_ref, row_number() OVER (ORDER BY job_ref) AS ord FROM (SELECT job_ref, run_at, map_ref FROM batch_runs UNION ALL SELECT * FROM added)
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
current_routes AS (
  SELECT serial_number, arg_max(port, (job_ref, pos)) AS port,
         max(job_ref) AS job_ref, arg_max(map_ref, (job_ref, pos)) AS map_ref
  FROM hist GROUP BY serial_number
)
SELECT serial_number, port, job_ref FROM current_routes
