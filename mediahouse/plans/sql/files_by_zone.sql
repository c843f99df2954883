SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, type, count(*)::BIGINT AS count FROM media_tree GROUP BY type
