SELECT book_id, mean_rating AS average_reviews_rating,
    title, title_without_series, image_url, book_url, num_pages, format, edition_information, publisher,
    average_rating, ratings_count, description, authors, record_create_timestamp
FROM ranked_books
WHERE is_best_rated
ORDER BY mean_rating NULLS LAST, book_id
