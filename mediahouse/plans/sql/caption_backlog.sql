WITH pending AS (
    SELECT m.* FROM media_metadata m
    WHERE m.preview IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM image_captions c WHERE c.hash = m.hash)
),
backlog AS (
    SELECT hash, arg_max(preview, abs_filename) AS preview, max(abs_filename) AS abs_filename
    FROM pending GROUP BY hash
)
SELECT hash, preview, abs_filename FROM backlog
