WITH streaks AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id, day - (dense_rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS run
        FROM (SELECT DISTINCT user_id, record_create_timestamp::DATE AS day FROM current_reviews)
    )
    GROUP BY user_id, run
)
SELECT user_id, count(*) AS review_count, count(DISTINCT book_id) AS book_count,
    avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating,
    count(DISTINCT record_create_timestamp::DATE) AS active_days,
    (SELECT max(days) FROM streaks WHERE user_id = reader.user_id) AS longest_streak,
    (
        SELECT author_id FROM current_reviews WHERE user_id = reader.user_id AND author_id IS NOT NULL
        GROUP BY author_id ORDER BY count(*) DESC, author_id LIMIT 1
    ) AS favourite_author_id
FROM current_reviews AS reader
WHERE user_id IS NOT NULL
GROUP BY user_id
