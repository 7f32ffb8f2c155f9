WITH good AS (
    SELECT date_from, date_to, arg_min(body, (attempt, reply_id)) AS body
    FROM feed_replies
    WHERE http_status BETWEEN 200 AND 299 AND elapsed_ms <= 30000 AND attempt <= 6
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    GROUP BY ALL
),
answers AS (
    SELECT w.window_id, w.date_from, g.body
    FROM backfill_windows w JOIN good g
      ON epoch_ms(CAST(g.date_from AS TIMESTAMPTZ)) = epoch_ms(w.date_from) AND epoch_ms(CAST(g.date_to AS TIMESTAMPTZ)) = epoch_ms(w.date_to)
),
elements AS (
    SELECT window_id, date_from, unnest(CAST(body AS JSON[])) AS e, generate_subscripts(CAST(body AS JSON[]), 1) AS pos FROM answers
),
records AS (
    SELECT window_id, date_from, pos, e->>'serialNumber' AS serial_number, TRY_CAST(e->>'logisticsPointId' AS INT) AS point,
           e->>'logisticsPointName' AS name, TRY_CAST(e->>'updatedAt' AS TIMESTAMPTZ) AS updated_at
    FROM elements
),
rejected AS (
    SELECT DISTINCT window_id FROM records WHERE serial_number IS NULL OR point IS NULL OR name IS NULL OR updated_at IS NULL
),
newest AS (
    SELECT window_id, date_from, serial_number, arg_max(name, (updated_at, pos)) AS name, max(updated_at) AS updated_at
    FROM records WHERE window_id NOT IN (SELECT window_id FROM rejected) GROUP BY ALL
),
state AS (
    SELECT serial_number, arg_max(window_id, (date_from, window_id)) AS window_id,
           arg_max(substr(name, 1, 3), (date_from, window_id)) AS numeration, arg_max(updated_at, (date_from, window_id)) AS updated_at
    FROM newest GROUP BY ALL
),
elements_of_maps AS (
    SELECT id, unnest(CAST(data AS JSON[])) AS e, generate_subscripts(CAST(data AS JSON[]), 1) AS pos FROM batch_ledger WHERE type = 'sort_map'
),
entries AS (
    SELECT id, pos, substr(e->>'numeration', 1, 3) AS numeration,
           CASE WHEN regexp_full_match(e->>'port', '-?[0-9]+') THEN TRY_CAST(e->>'port' AS INT) END AS port
    FROM elements_of_maps
),
version AS (
    SELECT max(id) AS id FROM (SELECT id FROM entries GROUP BY id HAVING count(*) = count(port))
),
ports AS (
    SELECT numeration, arg_max(port, pos) AS port FROM entries WHERE id = (SELECT id FROM version) GROUP BY ALL
)
SELECT serial_number, window_id, numeration, updated_at, port
FROM state LEFT JOIN ports USING (numeration)
WHERE updated_at >= (SELECT max(date_to) FROM backfill_windows) - INTERVAL 21 DAY
   OR window_id = (SELECT arg_max(window_id, (date_from, window_id)) FROM backfill_windows)
