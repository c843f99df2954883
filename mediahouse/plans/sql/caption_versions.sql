SELECT hash, caption FROM (
    SELECT hash, caption,
           row_number() OVER (PARTITION BY create_ts, hash ORDER BY caption_conf_id DESC, caption DESC) AS rn
    FROM image_captions
) WHERE rn = 1
