SELECT path, modified, length FROM inbox_files WHERE lower(path) LIKE '%.pdf'
