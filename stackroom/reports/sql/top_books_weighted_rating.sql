WITH known AS (
    FROM rated_reviews SEMI JOIN current_books USING (book_id)
)
SELECT (row_number() OVER (ORDER BY round(weighted_rating, 6) DESC, book_id))::INT AS rank, *
FROM (
    SELECT book_id, count(*) AS rated_count, avg(review_rating) AS mean_rating,
        (sum(review_rating) + 10 * (SELECT avg(review_rating) FROM known)) / (count(*) + 10) AS weighted_rating
    FROM known
    GROUP BY book_id
)
QUALIFY rank <= 100
