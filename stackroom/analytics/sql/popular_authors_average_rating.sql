SELECT author_id, mean_rating AS average_review_rating,
    name, role, profile_url, average_rating, rating_count, text_review_count, record_create_timestamp
FROM ranked_authors
WHERE is_best_rated
