SELECT (row_number() OVER (ORDER BY count(*) DESC, book_id))::INT AS rank, book_id, count(*) AS review_count,
    avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating
FROM current_reviews
WHERE book_id IS NOT NULL AND record_create_timestamp > '2024-05-01' AND record_create_timestamp < '2024-05-31'
GROUP BY book_id
QUALIFY rank <= 10
