SELECT author_id, (row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, book_id))::INT AS rank,
    book_id, count(*) AS review_count, avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating
FROM current_reviews
WHERE author_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY author_id, book_id
QUALIFY rank <= 3
