SELECT run_at + INTERVAL 80 MINUTE AS stale_from, next_at AS stale_to, job_ref AS last_job_ref
FROM (SELECT job_ref, run_at, lead(run_at) OVER (ORDER BY run_at, job_ref) AS next_at FROM batch_runs)
WHERE next_at IS NULL OR next_at > run_at + INTERVAL 80 MINUTE
