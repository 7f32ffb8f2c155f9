SELECT id, json_extract_string(data, '$.dateTo') AS date_to_text,
       CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CASE WHEN regexp_matches(json_extract_string(data, '$.dateTo'), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN json_extract_string(data, '$.dateTo') ELSE json_extract_string(data, '$.dateTo') || 'Z' END AS TIMESTAMPTZ) END AS date_to
FROM batch_ledger WHERE type = 'ingest' ORDER BY id DESC LIMIT 1
