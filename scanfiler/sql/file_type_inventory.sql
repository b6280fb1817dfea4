WITH f AS (
    SELECT regexp_extract(regexp_extract(path, '(?s)([^/]*)$', 1), '(?s)^.+\.([^.]*)$', 1) AS extension, length FROM inbox_files
)
SELECT extension, lower(extension) = 'pdf' AS is_pdf, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty
FROM f GROUP BY extension
