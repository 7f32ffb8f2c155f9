WITH b AS (SELECT TIMESTAMPTZ '2026-03-01 12:34:56+00' - INTERVAL 2 HOUR AS s, TIMESTAMPTZ '2026-03-01 12:34:56+00' AS e
  WHERE NOT EXISTS (SELECT 1 FROM batch_ledger WHERE type = 'ingest' AND created_at <= TIMESTAMPTZ '2026-03-01 12:34:56+00')),
pieces AS (
  SELECT *, greatest(h, s) AS piece_start, least(h + INTERVAL 1 HOUR, e) AS piece_end
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', timezone('UTC', s)), date_trunc('hour', timezone('UTC', e - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AT TIME ZONE 'UTC' AS h
        FROM b WHERE s < e)
)
SELECT piece_start AS date_from, piece_end AS date_to, CASE WHEN piece_start <> date_trunc('hour', timezone('UTC', piece_start)) AT TIME ZONE 'UTC' THEN 'leading' WHEN piece_end <> date_trunc('hour', timezone('UTC', piece_end)) AT TIME ZONE 'UTC' THEN 'trailing' ELSE 'normal' END AS type FROM pieces ORDER BY piece_start LIMIT 1
