SELECT m.abs_filename, CASE WHEN contains(m.abs_filename, '.') AND regexp_extract(m.abs_filename, '([^.]*)$', 1) <> '' THEN regexp_extract(m.abs_filename, '([^.]*)$', 1) ELSE m.abs_filename END AS file_type, m.exif
FROM media_metadata m JOIN media_tree t ON t.abs_filename = m.abs_filename AND t.type = 'collection'
WHERE m.preview IS NULL
