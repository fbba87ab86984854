SELECT * FROM stored_reviews
