WITH stored AS (
    FROM (SELECT *, if(batch_date < '2024-05-15', 1, 2) AS staged_in, unnest([1, 2]) AS load_no FROM raw_reviews)
    WHERE review_id IS NOT NULL AND record_create_timestamp IS NOT NULL AND staged_in <= load_no
    QUALIFY rank() OVER (PARTITION BY load_no, review_id ORDER BY staged_in DESC, record_create_timestamp DESC) = 1
)
SELECT load_no, author_id, count(*) AS review_count,
    count(*) FILTER (review_rating BETWEEN 0 AND 5) AS rated_count,
    avg(review_rating) FILTER (review_rating BETWEEN 0 AND 5) AS mean_rating
FROM stored
WHERE author_id IS NOT NULL
GROUP BY ALL
