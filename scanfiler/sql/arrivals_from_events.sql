WITH keyed AS (
    SELECT CASE WHEN event = 'created' AND NOT coalesce(is_directory, false) AND lower(path) LIKE '%.pdf' THEN path
                WHEN event = 'moved' AND lower(dest_path) LIKE '%.pdf' THEN dest_path END AS arrived,
           event_id, ts, event, path
    FROM watch_events
), arrivals AS (
    SELECT arrived AS path, min(event_id) AS first_event_id, arg_min(ts, event_id) AS first_ts, count(*) AS arrivals
    FROM keyed WHERE arrived IS NOT NULL GROUP BY arrived
), deletes AS (
    SELECT path, max(event_id) AS last_delete FROM watch_events WHERE event = 'deleted' GROUP BY path
), arrival_rows AS (
    SELECT a.path, a.first_event_id, a.first_ts, a.arrivals, coalesce(d.last_delete > a.first_event_id, false) AS deleted
    FROM arrivals a LEFT JOIN deletes d USING (path)
)
SELECT * FROM arrival_rows
