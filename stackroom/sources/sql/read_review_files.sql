SELECT file_id, fields[1]::BIGINT AS review_id, fields[2]::BIGINT AS user_id, fields[3]::BIGINT AS book_id,
    fields[4]::BIGINT AS author_id, fields[5] AS review_text, fields[6]::DOUBLE AS review_rating,
    fields[7]::INT AS review_votes, fields[8]::BOOLEAN AS spoiler_flag, fields[9] AS spoiler_state,
    fields[10] AS review_added_date, fields[11] AS review_updated_date, fields[12]::INT AS review_read_count,
    fields[13]::INT AS comments_count, fields[14] AS review_url, fields[15]::TIMESTAMP AS record_create_timestamp
FROM landed_records
WHERE entity = 'reviews' AND verdict = 'accepted'
