SELECT * EXCLUDE (batch_date)
FROM clean_users
WHERE user_id IS NOT NULL AND record_create_timestamp IS NOT NULL
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY batch_date >= '2024-05-15' DESC, record_create_timestamp DESC) = 1
