SELECT month, (row_number() OVER (PARTITION BY month ORDER BY review_count DESC, author_id))::INT AS rank,
    author_id, review_count, review_count / sum(review_count) OVER (PARTITION BY month) AS share
FROM (
    SELECT date_trunc('month', review_added_date)::DATE AS month, author_id, count(*) AS review_count
    FROM stored_reviews
    WHERE author_id IS NOT NULL AND review_added_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
