SELECT path, modified, length, content FROM inbox_files WHERE lower(path) LIKE '%.pdf'
