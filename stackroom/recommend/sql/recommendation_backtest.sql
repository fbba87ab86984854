WITH past AS (
    SELECT DISTINCT user_id, book_id
    FROM (
        FROM raw_reviews WHERE review_id IS NOT NULL AND record_create_timestamp < '2024-06-15'
        QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY review_id)
    )
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
),
good_authors AS (
    FROM raw_authors WHERE author_id IS NOT NULL AND record_create_timestamp < '2024-06-15'
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY author_id)
        AND average_rating > 3.5 AND NOT isnan(average_rating)
),
good_books AS (
    FROM raw_books WHERE book_id IS NOT NULL AND record_create_timestamp < '2024-06-15'
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY book_id)
        AND average_rating > 3.5 AND NOT isnan(average_rating)
),
targets AS (FROM (FROM links EXCEPT FROM past) SEMI JOIN past USING (user_id)),
readers AS (SELECT user_id, count(*) AS wanted FROM targets GROUP BY user_id),
popular AS (SELECT book_id, count(*) AS links FROM past GROUP BY book_id),
shelves AS (
    SELECT 'popular' AS method, * FROM popular
    UNION ALL
    SELECT 'high_rated', * FROM popular
    WHERE book_id IN (SELECT book_id FROM good_books SEMI JOIN good_authors ON authors = author_id)
),
given AS (
    SELECT method, user_id, book_id, row_number() OVER (PARTITION BY method, user_id ORDER BY links DESC, book_id) AS rank
    FROM (FROM readers CROSS JOIN shelves) ANTI JOIN past USING (user_id, book_id)
    QUALIFY rank <= 10
),
found AS (
    SELECT method, user_id, count(*) AS hits, sum(1 / log2(rank + 1)) AS gain
    FROM given SEMI JOIN targets USING (user_id, book_id) GROUP BY ALL
)
SELECT method, count(user_id) AS reader_count, coalesce(sum(hits), 0) AS hits,
    (SELECT count(DISTINCT book_id) FROM given WHERE given.method = methods.method) AS book_count,
    avg(coalesce(hits, 0) / wanted) AS recall,
    avg(coalesce(gain, 0) / (SELECT sum(1 / log2(i + 1)) FROM range(1, 11) AS ranks(i) WHERE i <= wanted)) AS ndcg
FROM (VALUES ('popular'), ('high_rated')) AS methods(method)
LEFT JOIN readers ON true
LEFT JOIN found USING (method, user_id)
GROUP BY method
