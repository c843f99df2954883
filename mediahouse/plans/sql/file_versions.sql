WITH complete AS (
    SELECT crawl_ts, row_number() OVER (ORDER BY crawl_ts) AS n, lead(crawl_ts) OVER (ORDER BY crawl_ts) AS next_ts
    FROM (SELECT DISTINCT crawl_ts FROM crawls)
),
folded AS (
    SELECT *, translate(abs_filename, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lp FROM crawl_listings
),
seen AS (
    SELECT crawl_ts, abs_filename, max({'s': snapshot_time, 'm': last_modified_ts, 'z': size}) AS v
    FROM folded
    WHERE size <> 0
      AND NOT contains(lp, '/captureone/')
      AND NOT contains(abs_filename, '/.')
      AND regexp_matches(lp, '(?s)\.(rw2|jpg|jpeg|heic|nef|gif|png|mp4|mov)$')
    GROUP BY crawl_ts, abs_filename
),
runs AS (
    -- Within a version, the crawl's number grows as fast as the row's.
    SELECT abs_filename, v.z AS size, v.m AS last_modified_ts, crawl_ts, n, next_ts,
           n - row_number() OVER (PARTITION BY abs_filename, v.z, v.m ORDER BY n) AS version
    FROM seen JOIN complete USING (crawl_ts)
)
SELECT abs_filename, size, last_modified_ts, min(crawl_ts) AS valid_from, arg_max({'x': next_ts}, n).x AS valid_to
FROM runs GROUP BY abs_filename, size, last_modified_ts, version
