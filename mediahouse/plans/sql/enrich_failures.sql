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
backlog AS (
    SELECT t.abs_filename FROM media_tree t
    WHERE t.size < 1000000000
      AND NOT EXISTS (SELECT 1 FROM media_metadata m WHERE m.abs_filename = t.abs_filename)
),
stored AS (
    SELECT abs_filename, hash, exif, preview FROM (
        SELECT d.*, row_number() OVER (PARTITION BY d.abs_filename ORDER BY d.received_ts) AS rn
        FROM decoded d JOIN backlog b ON b.abs_filename = d.abs_filename
        WHERE d.error IS NULL
    ) WHERE rn = 1
),
failed AS (
    SELECT b.abs_filename FROM backlog b
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.abs_filename = b.abs_filename)
),
last_reply AS (
    SELECT abs_filename, error, received_ts FROM (
        SELECT d.*, row_number() OVER (PARTITION BY d.abs_filename ORDER BY d.received_ts DESC) AS rn
        FROM decoded d WHERE d.abs_filename IN (SELECT abs_filename FROM failed)
    ) WHERE rn = 1
)
SELECT f.abs_filename, coalesce(l.error, 'no reply') AS error, l.received_ts
FROM failed f LEFT JOIN last_reply l ON l.abs_filename = f.abs_filename
