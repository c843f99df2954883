WITH valid AS (
    SELECT abs_filename, received_ts, status,
           CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
    FROM extractor_replies
),
parsed AS (
    SELECT abs_filename, received_ts, status, body,
           status = 200
           AND body IS NOT NULL
           AND json_type(body) = 'OBJECT'
           AND coalesce(json_type(body, '$.hash') = 'VARCHAR', false)
           AND length(json_extract_string(body, '$.hash')) > 0
           AND coalesce(json_type(body, '$.exif') IN ('OBJECT', 'NULL'), true)
           AND (coalesce(json_type(body, '$.preview') = 'NULL', true)
                OR (json_type(body, '$.preview') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(body, '$.preview'), '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')))
           AS usable
    FROM valid
),
decoded AS (
    SELECT abs_filename, received_ts,
           CASE WHEN usable THEN json_extract_string(body, '$.hash') END AS hash,
           CASE WHEN usable AND json_type(body, '$.exif') = 'OBJECT' THEN json_extract(body, '$.exif')::VARCHAR END AS exif,
           CASE WHEN usable AND json_type(body, '$.preview') = 'VARCHAR'
                THEN from_base64(json_extract_string(body, '$.preview')) END AS preview,
           CASE WHEN usable THEN NULL
                WHEN status <> 200 THEN 'status ' || status::VARCHAR
                ELSE 'malformed' END AS error
    FROM parsed
),
first_usable AS (
    SELECT abs_filename, hash, exif, preview FROM (
        SELECT *, row_number() OVER (PARTITION BY abs_filename ORDER BY received_ts) AS rn
        FROM decoded WHERE error IS NULL
    ) WHERE rn = 1
),
incoming AS (
    SELECT abs_filename, hash,
           regexp_replace(exif, '("(?:[^"\\]|\\.)*")|[ \t\n\r]+', '\1', 'g') AS exif, preview
    FROM media_metadata
    UNION ALL
    SELECT f.* FROM first_usable f
    WHERE NOT EXISTS (SELECT 1 FROM media_metadata m WHERE m.abs_filename = f.abs_filename)
)
SELECT coalesce(s.abs_filename, i.abs_filename) AS abs_filename,
       CASE WHEN s.abs_filename IS NULL OR NOT (s.hash IS NOT DISTINCT FROM i.hash
                AND s.exif IS NOT DISTINCT FROM i.exif AND s.preview IS NOT DISTINCT FROM i.preview)
            THEN i.hash ELSE s.hash END AS hash,
       CASE WHEN s.abs_filename IS NULL OR NOT (s.hash IS NOT DISTINCT FROM i.hash
                AND s.exif IS NOT DISTINCT FROM i.exif AND s.preview IS NOT DISTINCT FROM i.preview)
            THEN i.exif ELSE s.exif END AS exif,
       CASE WHEN s.abs_filename IS NULL OR NOT (s.hash IS NOT DISTINCT FROM i.hash
                AND s.exif IS NOT DISTINCT FROM i.exif AND s.preview IS NOT DISTINCT FROM i.preview)
            THEN i.preview ELSE s.preview END AS preview,
       CASE WHEN s.abs_filename IS NULL THEN 'insert'
            WHEN s.hash IS NOT DISTINCT FROM i.hash AND s.exif IS NOT DISTINCT FROM i.exif
                 AND s.preview IS NOT DISTINCT FROM i.preview THEN 'keep'
            ELSE 'update' END AS action
FROM media_metadata s FULL OUTER JOIN incoming i ON i.abs_filename = s.abs_filename
