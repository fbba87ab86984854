WITH ids AS (
    SELECT entity AS table_name, id, 1 AS copies
    FROM arrivals WHERE id IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY entity, id)
    UNION ALL
    SELECT table_name, id, row_count FROM listed_ids WHERE window_start = '2024-05-01'
),
written AS (
    SELECT unnest([
        'authors', 'reviews', 'books', 'users',
        'popular_authors_review_count', 'popular_authors_average_rating', 'best_authors',
        'popular_books_review_count', 'popular_books_average_rating', 'best_books'
    ]) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(DISTINCT id) AS id_count,
    min(id) AS min_id, max(id) AS max_id, count(id) > 0 AS passed
FROM written LEFT JOIN ids USING (table_name)
GROUP BY table_name
