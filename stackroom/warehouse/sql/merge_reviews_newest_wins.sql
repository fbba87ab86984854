SELECT DISTINCT * FROM current_reviews
