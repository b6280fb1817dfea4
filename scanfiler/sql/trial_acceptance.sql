WITH trials AS (SELECT DISTINCT * FROM osd_trials)
SELECT trial, dpi, count(*) AS attempts, count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'osd_failed') AS osd_failed, count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'ok' AND coalesce(conf, 0) >= 2) AS accepted,
       (count(*) FILTER (WHERE status = 'ok' AND coalesce(conf, 0) >= 2)) / count(*) AS accept_rate
FROM trials GROUP BY trial, dpi
