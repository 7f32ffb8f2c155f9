SELECT job_ref, run_at,
  strftime(timezone('Europe/Skopje', run_at), '%Y-%m-%dT%H:%M:%S.') || lpad(CAST((epoch_us(run_at) % 1000000) // 1000 AS VARCHAR), 3, '0') ||
  CASE WHEN (epoch_us(timezone('Europe/Skopje', run_at)::TIMESTAMP AT TIME ZONE 'UTC') - epoch_us(run_at)) // 60000000 >= 0 THEN '+' ELSE '-' END ||
  lpad(CAST(abs((epoch_us(timezone('Europe/Skopje', run_at)::TIMESTAMP AT TIME ZONE 'UTC') - epoch_us(run_at)) // 60000000) // 60 AS VARCHAR), 2, '0') || ':' ||
  lpad(CAST(abs((epoch_us(timezone('Europe/Skopje', run_at)::TIMESTAMP AT TIME ZONE 'UTC') - epoch_us(run_at)) // 60000000) % 60 AS VARCHAR), 2, '0') AS run_at_local
FROM batch_runs
