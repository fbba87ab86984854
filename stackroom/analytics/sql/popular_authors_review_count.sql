SELECT author_id, review_count,
    name, role, profile_url, average_rating, rating_count, text_review_count, record_create_timestamp
FROM ranked_authors
WHERE is_most_reviewed
