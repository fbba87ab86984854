SELECT author_id, record_create_timestamp::DATE AS day, count(*) AS event_count,
    count(*) FILTER (review_rating BETWEEN 0 AND 5) AS rated_count,
    avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating
FROM on_time_reviews
WHERE author_id IS NOT NULL
GROUP BY ALL
