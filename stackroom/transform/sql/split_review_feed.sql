SELECT 'authors' AS entity, author_id AS id, author_id, nullif(name, '') AS text_value, average_rating AS rating,
    record_create_timestamp
FROM review_feed
UNION ALL
SELECT 'reviews', review_id, author_id,
    nullif(array_to_string(regexp_extract_all(replace(review_text, chr(10), ''), '[^\pZ\t-\r\x1c-\x1f\x85]+'), ' '), ''),
    review_rating, record_create_timestamp
FROM review_feed
UNION ALL
SELECT 'books', book_id, author_id, nullif(title, ''), average_rating, record_create_timestamp FROM review_feed
UNION ALL
SELECT 'users', user_id, NULL, nullif(location, ''), NULL, record_create_timestamp FROM review_feed
