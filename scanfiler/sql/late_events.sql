WITH h AS (
    SELECT event_id, ts, event, path, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
    FROM watch_events
)
SELECT event_id, ts, event, path, (epoch_us(high_ts) - epoch_us(ts)) / 1e6 AS lag_s
FROM h WHERE epoch_us(high_ts) - epoch_us(ts) > 600 * 1e6
