SELECT entity, id, nullif(text, '') AS text_value, record_create_timestamp, DATE '2024-07-01' AS batch_date
FROM (
    SELECT 'authors' AS entity, author_id AS id, name AS text, record_create_timestamp FROM raw_authors
    UNION ALL SELECT 'reviews', review_id, review_text, record_create_timestamp FROM raw_reviews
    UNION ALL SELECT 'books', book_id, description, record_create_timestamp FROM raw_books
    UNION ALL SELECT 'users', user_id, location, record_create_timestamp FROM raw_users
)
