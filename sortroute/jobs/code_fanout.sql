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
),
cp AS (
  SELECT job_ref AS map_ref, numeration AS code, list(port ORDER BY pos) AS ports, count(*) AS entries, arg_max(port, pos) AS winner_port
  FROM maps GROUP BY ALL
)
SELECT map_ref, code, ports, winner_port FROM cp WHERE entries >= 2
