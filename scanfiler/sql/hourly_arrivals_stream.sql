WITH h AS (
    SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
    FROM watch_events
), arrivals AS (
    SELECT date_trunc('hour', ts) AS hour,
           CASE WHEN event = 'created' AND NOT coalesce(is_directory, false) AND lower(path) LIKE '%.pdf' THEN path
                WHEN event = 'moved' AND lower(dest_path) LIKE '%.pdf' THEN dest_path END AS arrived,
           coalesce(epoch_us(high_ts) - epoch_us(ts) > 600 * 1e6, false) AS late
    FROM h
)
SELECT hour, count(*) AS arrivals, count(DISTINCT arrived) AS distinct_paths, count(*) FILTER (WHERE late) AS late
FROM arrivals WHERE arrived IS NOT NULL GROUP BY hour
