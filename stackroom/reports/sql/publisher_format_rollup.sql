WITH labelled AS (
    SELECT current_reviews.*, coalesce(house, '(unknown)') AS house, coalesce(binding, '(unknown)') AS binding
    FROM current_reviews
    LEFT JOIN (
        SELECT book_id, max(nullif(lower(trim(publisher, ' ')), '')) AS house,
            max(nullif(lower(trim(format, ' ')), '')) AS binding
        FROM current_books GROUP BY book_id
    ) USING (book_id)
)
SELECT (2 - grouping(house) - grouping(binding))::INT AS level,
    coalesce(house, '(all)') AS publisher, coalesce(binding, '(all)') AS format,
    count(*) AS review_count, count(DISTINCT book_id) AS book_count, count(DISTINCT user_id) AS reader_count,
    avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating
FROM labelled
GROUP BY ROLLUP (house, binding)
HAVING count(*) > 0
