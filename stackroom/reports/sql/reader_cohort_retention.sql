WITH activity AS (
    SELECT user_id, review_added_date,
        date_trunc('month', min(review_added_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM stored_reviews
    WHERE user_id IS NOT NULL AND review_added_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, review_added_date)::INT AS months_since,
    count(DISTINCT user_id) AS active_readers, cohort_size, active_readers / cohort_size AS retention
FROM activity JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
