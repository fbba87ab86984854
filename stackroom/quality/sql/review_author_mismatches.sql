SELECT book_id, author_id, count(*) AS row_count, min(record_create_timestamp) AS first_seen,
    min(list_min(credited)) AS book_author_id
FROM current_reviews
JOIN (SELECT book_id, list(authors) AS credited FROM current_books WHERE authors IS NOT NULL GROUP BY book_id)
    USING (book_id)
WHERE NOT list_contains(credited, author_id)
GROUP BY book_id, author_id
