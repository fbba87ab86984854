WITH texts AS (
    SELECT 'authors' AS entity, author_id AS id, name, role, profile_url FROM current_authors
    UNION ALL BY NAME
    SELECT 'reviews' AS entity, review_id AS id, review_text, spoiler_state, review_url FROM current_reviews
    UNION ALL BY NAME
    SELECT 'books' AS entity, book_id AS id, title, title_without_series, image_url, book_url, format,
        edition_information, publisher, description
    FROM current_books
    UNION ALL BY NAME
    SELECT 'users' AS entity, user_id AS id, user_name, user_display_name, location, profile_link, uri,
        user_image_url, small_image_url
    FROM current_users
)
SELECT entity, id, column_name, if(column_name IN ('review_text', 'description'), 65535, 256) AS byte_limit,
    max(strlen(text)) AS max_bytes, count(*) AS row_count
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (entity, id)) INTO NAME column_name VALUE text)
WHERE strlen(text) > byte_limit
GROUP BY ALL
