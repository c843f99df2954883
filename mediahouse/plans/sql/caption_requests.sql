WITH pending AS (
    SELECT m.* FROM media_metadata m
    WHERE m.preview IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM image_captions c WHERE c.hash = m.hash)
),
backlog AS (
    SELECT hash, arg_max(preview, abs_filename) AS preview, max(abs_filename) AS abs_filename
    FROM pending GROUP BY hash
),
conf AS (
    SELECT c.id, c.model, c.prompt FROM caption_configs c
    WHERE c.id = (SELECT arg_max(caption_conf_id, selection_ts) FROM caption_selections)
)
SELECT b.hash,
       json_object('model', c.model, 'prompt', c.prompt, 'stream', false,
                   'images', [to_base64(b.preview)])::VARCHAR AS request
FROM backlog b, conf c
