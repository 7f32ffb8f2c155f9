WITH bad AS (
    SELECT job_ref FROM parcel_updates
    GROUP BY job_ref
    HAVING bool_or(serial_number IS NULL OR logistics_point_id IS NULL OR logistics_point_name IS NULL OR updated_at IS NULL)
),
reports AS (
    SELECT serial_number, updated_at, arg_max(logistics_point_id, (job_ref, seq)) AS point
    FROM parcel_updates
    WHERE job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest') AND job_ref NOT IN (SELECT job_ref FROM bad)
    GROUP BY ALL
),
moves AS (
    SELECT *, lag(point) OVER (PARTITION BY serial_number ORDER BY updated_at) AS before FROM reports
),
stays AS (
    SELECT point, updated_at, lead(updated_at) OVER (PARTITION BY serial_number ORDER BY updated_at) AS until
    FROM moves WHERE before IS DISTINCT FROM point
),
lengths AS (
    SELECT point, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, epoch_us(until) - epoch_us(updated_at) AS micros
    FROM stays WHERE until IS NOT NULL
)
SELECT point AS logistics_point_id, day, count(*) AS stays, sum(micros) / count(*) / 1e6 AS mean_seconds,
       median(micros) / 1e6 AS median_seconds, max(micros) / 1e6 AS max_seconds
FROM lengths GROUP BY ALL
