SELECT *, row_count > 0 AS passed
FROM (
    SELECT 'authors' AS table_name, 1 AS position, count(*) AS row_count FROM current_authors
    UNION ALL SELECT 'reviews', 2, count(*) FROM current_reviews
    UNION ALL SELECT 'books', 3, count(*) FROM current_books
    UNION ALL SELECT 'users', 4, count(*) FROM current_users
    UNION ALL SELECT 'best_authors', 5, 0
)
