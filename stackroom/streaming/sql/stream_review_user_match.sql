SELECT review_id, user_id, review.record_create_timestamp AS review_time,
    profile.record_create_timestamp AS user_time, location
FROM on_time_reviews AS review JOIN raw_users AS profile USING (user_id)
WHERE profile.batch_date - user_time::DATE BETWEEN 0 AND 7
    AND user_time BETWEEN review_time - INTERVAL 1 HOUR AND review_time + INTERVAL 1 HOUR
