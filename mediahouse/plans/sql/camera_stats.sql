SELECT body_sn, maker, model, count(*) AS col_img_count,
       min(shutter_count) AS col_min_shutter_count, max(shutter_count) AS col_max_shutter_count
FROM (
    SELECT json_extract_string(exif, '$."EXIF BodySerialNumber"') AS body_sn, json_extract_string(exif, '$."Image Make"') AS maker,
           json_extract_string(exif, '$."Image Model"') AS model,
           CASE WHEN regexp_full_match(trim(json_extract_string(exif, '$."MakerNote TotalShutterReleases"'), ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(json_extract_string(exif, '$."MakerNote TotalShutterReleases"'), ' ') AS INTEGER) END AS shutter_count
    FROM media_metadata
)
GROUP BY body_sn, maker, model
