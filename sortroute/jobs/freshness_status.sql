WITH last AS (
  SELECT name, max(CASE WHEN seen_at <= TIMESTAMPTZ '2026-03-12 04:21:00+00' THEN seen_at END) AS last
  FROM heartbeats GROUP BY name
)
SELECT name, last + INTERVAL 80 MINUTE AS expires_at,
       (last IS NULL OR TIMESTAMPTZ '2026-03-12 04:21:00+00' > last + INTERVAL 80 MINUTE) AS is_stale,
       coalesce(greatest(0, floor(epoch_us(last + INTERVAL 80 MINUTE) - epoch_us(TIMESTAMPTZ '2026-03-12 04:21:00+00')) // 1000), 0)::BIGINT AS remaining_ms
FROM last
