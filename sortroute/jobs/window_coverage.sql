WITH windows AS (
  SELECT id AS window_id, CASE WHEN regexp_matches(json_extract_string(data, '$.dateFrom'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateFrom'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateFrom') ELSE json_extract_string(data, '$.dateFrom') || 'Z' END AS TIMESTAMPTZ) END AS date_from,
         CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateTo') ELSE json_extract_string(data, '$.dateTo') || 'Z' END AS TIMESTAMPTZ) END AS date_to
  FROM batch_ledger WHERE type = 'ingest'
),
hours AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ '2026-03-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start),
parts AS (
  SELECT h.hour_start, greatest(w.date_from, h.hour_start) AS lo, least(w.date_to, h.hour_start + INTERVAL 1 HOUR) AS hi
  FROM hours h JOIN windows w ON w.date_from < h.hour_start + INTERVAL 1 HOUR AND w.date_to > h.hour_start AND w.date_from < w.date_to
),
m AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR lo > reach THEN 1 ELSE 0 END) OVER (PARTITION BY hour_start ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS grp
  FROM (SELECT *, max(hi) OVER (PARTITION BY hour_start ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM parts)
),
u AS (SELECT hour_start, grp, min(lo) AS lo, max(hi) AS hi, count(*) AS n FROM m GROUP BY ALL)
SELECT h.hour_start, coalesce(sum(u.n), 0)::BIGINT AS windows,
       coalesce(sum((epoch_us(u.hi) - epoch_us(u.lo)) / 1e6), 0)::DOUBLE AS covered_seconds
FROM hours h LEFT JOIN u USING (hour_start) GROUP BY h.hour_start
