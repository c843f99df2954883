WITH latest AS (
    SELECT hash, caption FROM (
        SELECT hash, caption,
               row_number() OVER (PARTITION BY hash ORDER BY create_ts DESC, caption_conf_id DESC, caption DESC) AS rn
        FROM image_captions
    ) WHERE rn = 1
)
SELECT hash, caption FROM latest
