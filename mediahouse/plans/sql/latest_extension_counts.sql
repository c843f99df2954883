SELECT file_type, arg_max(cnt, ts) AS cnt, max(ts) AS ts
FROM extension_history GROUP BY file_type
