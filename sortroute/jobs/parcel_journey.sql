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
)
SELECT v.serial_number, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       count(DISTINCT (updated_at, logistics_point_id, logistics_point_name)) AS records,
       count(DISTINCT logistics_point_id) AS points, count(DISTINCT job_ref) AS batches,
       (SELECT arg_max(numeration, job_ref) FROM newest_rows WHERE newest_rows.serial_number = v.serial_number) AS last_numeration
FROM valid v GROUP BY v.serial_number
