SELECT list_sort(list(path)) AS paths, count(*) AS n, any_value(length) AS length
FROM inbox_files WHERE length > 0 GROUP BY content HAVING count(*) >= 2
