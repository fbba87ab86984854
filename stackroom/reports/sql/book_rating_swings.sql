WITH voices AS (
    SELECT book_id, record_create_timestamp::DATE AS day, user_id, avg(review_rating) AS rating
    FROM rated_reviews WHERE book_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT book_id, day, count(*) AS reader_count, avg(rating) AS mean_rating
    FROM voices GROUP BY ALL HAVING count(*) >= 3
)
SELECT days.*, avg(rating) AS usual_rating, mean_rating - usual_rating AS swing
FROM days JOIN voices ON days.book_id = voices.book_id AND days.day != voices.day
GROUP BY days.book_id, days.day, reader_count, mean_rating
HAVING count(*) >= 3 AND round(abs(swing), 6) >= 1
