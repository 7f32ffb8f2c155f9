WITH rp AS (SELECT CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateTo') ELSE json_extract_string(data, '$.dateTo') || 'Z' END AS TIMESTAMPTZ) END AS s, TIMESTAMPTZ '2026-04-01 02:37:00+00' AS e FROM batch_ledger WHERE type = 'ingest' ORDER BY id DESC LIMIT 1),
pieces AS (
  SELECT *, greatest(h, s) AS piece_start, least(h + INTERVAL 1 HOUR, e) AS piece_end
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', timezone('UTC', s)), date_trunc('hour', timezone('UTC', e - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AT TIME ZONE 'UTC' AS h
        FROM rp WHERE s < e)
)
SELECT piece_start AS date_from, piece_end AS date_to, CASE WHEN piece_start <> date_trunc('hour', timezone('UTC', piece_start)) AT TIME ZONE 'UTC' THEN 'leading' WHEN piece_end <> date_trunc('hour', timezone('UTC', piece_end)) AT TIME ZONE 'UTC' THEN 'trailing' ELSE 'normal' END AS type FROM pieces
