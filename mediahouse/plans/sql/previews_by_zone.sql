SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, t.type, count(*)::BIGINT AS count
FROM media_tree t JOIN media_metadata m ON m.abs_filename = t.abs_filename
WHERE m.preview IS NOT NULL
GROUP BY t.type
