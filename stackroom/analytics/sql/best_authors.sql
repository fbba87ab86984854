SELECT author_id, review_count, mean_rating AS average_review_rating,
    name, role, profile_url, average_rating, rating_count, text_review_count, record_create_timestamp
FROM ranked_authors JOIN (SELECT author_id FROM ranked_authors WHERE is_most_reviewed) USING (author_id)
WHERE is_best_rated
