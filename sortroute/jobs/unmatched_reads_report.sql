WITH valid AS (
  SELECT DISTINCT u.job_ref, u.seq, u.serial_number, u.logistics_point_id,
         u.logistics_point_name, u.updated_at, substr(u.logistics_point_name, 1, 3) AS code
  FROM parcel_updates u
  WHERE u.job_ref IN (SELECT id FROM batch_ledger WHERE type = 'ingest')
    AND u.job_ref NOT IN (SELECT job_ref FROM parcel_updates
                          WHERE serial_number IS NULL OR logistics_point_id IS NULL
                             OR logistics_point_name IS NULL OR updated_at IS NULL)
),
known AS (SELECT DISTINCT serial_number FROM valid)
SELECT b.request_id, b.serial_number, b.created_at,
       upper(regexp_replace(b.serial_number, '^\s+|\s+$', '', 'g')) AS normalized,
       upper(regexp_replace(b.serial_number, '^\s+|\s+$', '', 'g')) IN (SELECT serial_number FROM known) AS matches_after_normalizing
FROM barcode_scans b WHERE b.serial_number NOT IN (SELECT serial_number FROM known)
