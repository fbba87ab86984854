WITH records(entity, id, author_id, text, rating, record_create_timestamp) AS (
    SELECT 'authors', author_id, author_id, name, average_rating, record_create_timestamp FROM review_feed
    UNION ALL
    SELECT 'reviews', review_id, author_id, replace(review_text, chr(10), ''), review_rating, record_create_timestamp
    FROM review_feed
    UNION ALL SELECT 'books', book_id, author_id, title, average_rating, record_create_timestamp FROM review_feed
    UNION ALL SELECT 'users', user_id, NULL, location, NULL, record_create_timestamp FROM review_feed
),
tidied AS (
    SELECT *, if(
        entity IN ('authors', 'reviews'), array_to_string(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+'), ' '), text
    ) AS tidy
    FROM records
)
SELECT entity, id, author_id, nullif(nullif(tidy, ''), chr(0)) AS text_value, rating, record_create_timestamp
FROM tidied
WHERE id IS NOT NULL
QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY entity, id)
