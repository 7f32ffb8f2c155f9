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
)
SELECT job_ref, (row_number() OVER (PARTITION BY job_ref ORDER BY page_no, page_id, position) - 1)::BIGINT AS seq,
       serial_number, logistics_point_id, logistics_point_name, updated_at
FROM parsed WHERE job_ref IN (SELECT job_ref FROM verdict WHERE registered AND ok_responses > 0 AND bad_records = 0)
