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
),
runs AS (
  SELECT job_ref, run_at, map_ref, row_number() OVER (ORDER BY job_ref) AS ord FROM batch_runs
),
last_run AS (SELECT * FROM runs WHERE job_ref = (SELECT max(job_ref) FROM runs)),
rw AS (
  SELECT newest_rows.*, r.ord FROM newest_rows JOIN runs r USING (job_ref)
),
rng AS (
  SELECT *, lead(ord) OVER (PARTITION BY serial_number ORDER BY ord) AS nxt FROM rw
),
snap AS (
  SELECT r2.job_ref, g.serial_number, g.numeration, g.updated_at, r2.ord
  FROM rng g JOIN runs r2 ON r2.ord >= g.ord AND (g.nxt IS NULL OR r2.ord < g.nxt)
  WHERE r2.ord = g.ord
     OR (g.updated_at >= r2.run_at - INTERVAL 21 DAY
         AND NOT EXISTS (SELECT 1 FROM barcode_scans s
                         WHERE s.serial_number = g.serial_number
                           AND s.created_at >= r2.run_at - INTERVAL 7 DAY
                           AND s.created_at <= r2.run_at))
)
SELECT job_ref, serial_number, numeration, updated_at FROM snap WHERE job_ref = (SELECT job_ref FROM last_run)
