SELECT review_id, user_id, book_id, author_id, review_rating, review_votes, record_create_timestamp
FROM current_reviews
