WITH RECURSIVE ratings AS (
    SELECT user_id, book_id, review_rating, avg(review_rating) OVER () AS mean
    FROM rated_reviews WHERE user_id IS NOT NULL AND book_id IS NOT NULL
),
arcs AS MATERIALIZED (
    SELECT review_rating, mean, unnest(['user', 'book']) AS node_type, unnest([user_id, book_id]) AS node_id,
        unnest(['book', 'user']) AS to_type, unnest([book_id, user_id]) AS to_id
    FROM ratings
),
biases AS (
    SELECT DISTINCT 0 AS step, node_type, node_id, 0::DOUBLE AS bias FROM arcs WHERE node_type = 'user'
    UNION ALL
    SELECT step + 1, to_type, to_id, sum(review_rating - mean - bias) / (count(*) + 5)
    FROM biases JOIN arcs USING (node_type, node_id)
    WHERE step < 20
    GROUP BY step, to_type, to_id
)
SELECT node_type, node_id, count(*) AS rated_count, avg(review_rating) AS mean_rating, max(mean + bias) AS adjusted_rating
FROM biases JOIN arcs USING (node_type, node_id)
WHERE step >= 19
GROUP BY node_type, node_id
