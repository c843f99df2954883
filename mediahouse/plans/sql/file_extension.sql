SELECT abs_filename, CASE WHEN contains(abs_filename, '.') AND regexp_extract(abs_filename, '([^.]*)$', 1) <> '' THEN regexp_extract(abs_filename, '([^.]*)$', 1) ELSE abs_filename END AS file_type FROM media_tree
