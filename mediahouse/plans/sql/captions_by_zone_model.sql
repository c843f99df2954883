SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, t.type, c.caption_conf_id, k.model, count(*)::BIGINT AS count
FROM media_tree t
JOIN media_metadata m ON m.abs_filename = t.abs_filename
JOIN image_captions c ON c.hash = m.hash
JOIN caption_configs k ON k.id = c.caption_conf_id
GROUP BY t.type, c.caption_conf_id, k.model
