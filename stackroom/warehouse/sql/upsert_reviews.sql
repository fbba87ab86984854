SELECT * EXCLUDE (batch_date)
FROM clean_reviews
WHERE review_id IS NOT NULL AND record_create_timestamp IS NOT NULL
QUALIFY rank() OVER (PARTITION BY review_id ORDER BY batch_date >= '2024-05-15' DESC, record_create_timestamp DESC) = 1
