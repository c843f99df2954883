SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, file_type, count(*)::BIGINT AS cnt
FROM (SELECT CASE WHEN contains(abs_filename, '.') AND regexp_extract(abs_filename, '([^.]*)$', 1) <> '' THEN regexp_extract(abs_filename, '([^.]*)$', 1) ELSE abs_filename END AS file_type FROM media_tree)
GROUP BY file_type
