WITH daily AS (
    SELECT CAST(modified AS DATE) AS day, count(*) AS files, sum(length) AS bytes
    FROM filed_files GROUP BY 1
)
SELECT day, files, bytes, sum(files) OVER (ORDER BY day) AS cumulative_files FROM daily
