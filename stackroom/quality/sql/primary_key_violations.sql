SELECT entity, id, record_create_timestamp, count(*) AS row_count, count(DISTINCT document) AS distinct_rows
FROM (
    SELECT 'authors' AS entity, author_id AS id, record_create_timestamp, to_json(current_authors) AS document
    FROM current_authors
    UNION ALL SELECT 'reviews', review_id, record_create_timestamp, to_json(current_reviews) FROM current_reviews
    UNION ALL SELECT 'books', book_id, record_create_timestamp, to_json(current_books) FROM current_books
    UNION ALL SELECT 'users', user_id, record_create_timestamp, to_json(current_users) FROM current_users
)
GROUP BY ALL
HAVING count(*) > 1
