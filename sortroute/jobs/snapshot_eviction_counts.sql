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
),
prior_at AS (
  SELECT r.ord AS j, r.job_ref, r.run_at, g.serial_number, g.updated_at, g.nxt
  FROM runs r JOIN rng g ON g.ord < r.ord AND (g.nxt IS NULL OR r.ord <= g.nxt)
),
cls AS (
  SELECT p.j, CASE WHEN EXISTS (SELECT 1 FROM barcode_scans b WHERE b.serial_number = p.serial_number
                     AND b.created_at >= p.run_at - INTERVAL 7 DAY AND b.created_at <= p.run_at) THEN 'scanned'
                   WHEN p.updated_at < p.run_at - INTERVAL 21 DAY THEN 'expired'
                   WHEN p.nxt = p.j THEN 'superseded' ELSE 'carried' END AS c
  FROM prior_at p
),
per AS (
  SELECT j, count(*) AS prior_rows, count(*) FILTER (WHERE c = 'scanned') AS dropped_scanned,
         count(*) FILTER (WHERE c = 'expired') AS dropped_expired,
         count(*) FILTER (WHERE c = 'superseded') AS superseded, count(*) FILTER (WHERE c = 'carried') AS carried
  FROM cls GROUP BY j
),
newr AS (SELECT ord AS j, count(*) AS new_rows FROM rw GROUP BY ord),
evict AS (
  SELECT r.job_ref, coalesce(prior_rows, 0) AS prior_rows, coalesce(dropped_scanned, 0) AS dropped_scanned,
         coalesce(dropped_expired, 0) AS dropped_expired, coalesce(superseded, 0) AS superseded,
         coalesce(carried, 0) AS carried, coalesce(new_rows, 0) AS new_rows,
         coalesce(carried, 0) + coalesce(new_rows, 0) AS total
  FROM runs r LEFT JOIN per ON per.j = r.ord LEFT JOIN newr ON newr.j = r.ord
)
SELECT * FROM evict
