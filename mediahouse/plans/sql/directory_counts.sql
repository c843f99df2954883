SELECT string_split(abs_filename, '/')[5] AS col_ts_dir,
       list_sort(list(abs_filename)) AS array_agg, count(*)::BIGINT AS count
FROM media_tree
WHERE type = 'collection'
GROUP BY col_ts_dir
ORDER BY count DESC, col_ts_dir ASC NULLS LAST
