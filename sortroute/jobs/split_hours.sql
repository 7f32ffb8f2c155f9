WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
),
spans AS (SELECT serial_number, min(updated_at) AS s, max(updated_at) AS e FROM valid GROUP BY 1),
pieces AS (
  SELECT *, greatest(h, s) AS piece_start, least(h + INTERVAL 1 HOUR, e) AS piece_end
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', timezone('UTC', s)), date_trunc('hour', timezone('UTC', e - INTERVAL 1 MICROSECOND)), INTERVAL 1 HOUR)) AT TIME ZONE 'UTC' AS h
        FROM spans WHERE s < e)
)
SELECT serial_number, piece_start, piece_end, CASE WHEN piece_start <> date_trunc('hour', timezone('UTC', piece_start)) AT TIME ZONE 'UTC' THEN 'leading' WHEN piece_end <> date_trunc('hour', timezone('UTC', piece_end)) AT TIME ZONE 'UTC' THEN 'trailing' ELSE 'normal' END AS kind FROM pieces
