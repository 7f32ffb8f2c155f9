SELECT * FROM batch_runs
