SELECT file_id, fields[1]::BIGINT AS user_id, fields[2] AS user_name, fields[3] AS user_display_name,
    fields[4] AS location, fields[5] AS profile_link, fields[6] AS uri, fields[7] AS user_image_url,
    fields[8] AS small_image_url, fields[9]::BOOLEAN AS has_image, fields[10]::TIMESTAMP AS record_create_timestamp
FROM landed_records
WHERE entity = 'users' AND verdict = 'accepted'
