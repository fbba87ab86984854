SELECT link, missing_id, count(*) AS row_count, min(record_create_timestamp) AS first_seen
FROM (
    SELECT 'reviews.user_id' AS link, user_id AS missing_id, record_create_timestamp
    FROM current_reviews ANTI JOIN current_users USING (user_id)
    UNION ALL
    SELECT 'reviews.book_id', book_id, record_create_timestamp
    FROM current_reviews ANTI JOIN current_books USING (book_id)
    UNION ALL
    SELECT 'reviews.author_id', author_id, record_create_timestamp
    FROM current_reviews ANTI JOIN current_authors USING (author_id)
    UNION ALL
    SELECT 'books.authors', authors, record_create_timestamp
    FROM current_books ANTI JOIN current_authors ON authors = author_id
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
