WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
)
SELECT day, rank::INT AS rank, logistics_point_id, updates FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY updates DESC, logistics_point_id) AS rank
  FROM (SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, logistics_point_id, count(*) AS updates FROM valid GROUP BY ALL))
WHERE rank <= 5
