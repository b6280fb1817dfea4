WITH trials AS (SELECT DISTINCT * FROM osd_trials), scored AS (
    SELECT path, page_no, trial, scored_at,
           CASE WHEN status = 'osd_failed' THEN 0 ELSE coalesce(rotate, 0) END AS r,
           status = 'ok' AND coalesce(conf, 0) >= 2 AS accepted,
           status IN ('ok', 'osd_failed') AS fallback
    FROM trials
), resolved AS (
    SELECT path, page_no,
        CAST(CASE WHEN bool_or(accepted) THEN arg_min(r, (trial, scored_at)) FILTER (WHERE accepted)
             WHEN bool_or(fallback) THEN arg_max(r, (trial, scored_at)) FILTER (WHERE fallback) ELSE 0 END AS INTEGER) AS angle,
        CAST(CASE WHEN bool_or(accepted) THEN min(trial) FILTER (WHERE accepted)
             WHEN bool_or(fallback) THEN max(trial) FILTER (WHERE fallback) END AS INTEGER) AS trial_used,
        CASE WHEN bool_or(accepted) THEN 'accepted' WHEN bool_or(fallback) THEN 'fallback' ELSE 'default' END AS source
    FROM scored GROUP BY path, page_no
)
SELECT path, page_no, angle, trial_used, source FROM resolved
