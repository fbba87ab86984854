WITH likes AS (
    SELECT user_id, author_id FROM rated_reviews WHERE user_id IS NOT NULL
    GROUP BY user_id, author_id HAVING round(avg(review_rating), 6) > 3.5
),
candidates AS (
    SELECT user_id, book_id, max(average_rating) AS book_rating
    FROM likes JOIN current_books ON authors = author_id
    WHERE average_rating > 3.5 AND average_rating <= 5
        AND author_id IN (SELECT author_id FROM current_authors WHERE average_rating > 3.5 AND average_rating <= 5)
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY book_rating DESC, book_id))::INT AS rank,
    book_id, book_rating
FROM candidates ANTI JOIN links USING (user_id, book_id)
QUALIFY rank <= 5
