WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
)
SELECT * FROM valid WHERE updated_at BETWEEN TIMESTAMPTZ '2026-03-12 03:00:00+00' AND TIMESTAMPTZ '2026-03-12 08:00:00+00'
