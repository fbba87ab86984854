SELECT book_id, round_even(round(mean_rating, 6), 0)::BIGINT AS average_reviews_rating, review_count,
    title, title_without_series, image_url, book_url, num_pages, format, edition_information, publisher,
    average_rating, ratings_count, description, authors, record_create_timestamp, mean_rating
FROM ranked_books JOIN (SELECT book_id FROM ranked_books WHERE is_most_reviewed) USING (book_id)
WHERE is_best_rated
