SELECT abs_filename, relative_path AS rel_filename,
       regexp_extract(abs_filename, '([^/]*)$', 1) AS short_filename,
       CASE WHEN contains(abs_filename, '/') THEN regexp_extract(abs_filename, '(?s)^(.*)/', 1) ELSE abs_filename END AS directory
FROM media_tree
WHERE type = 'collection' AND upper(regexp_extract(relative_path, '([^.]*)$', 1)) IN ('MOV', 'MP4')
