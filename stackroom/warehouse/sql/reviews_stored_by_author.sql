SELECT review_id, author_id, book_id, review_rating, average_rating AS author_rating,
    review_rating - average_rating AS rating_gap
FROM current_reviews JOIN current_authors USING (author_id)
