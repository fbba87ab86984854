SELECT book_id, review_count,
    title, title_without_series, image_url, book_url, num_pages, format, edition_information, publisher,
    average_rating, ratings_count, description, authors, record_create_timestamp
FROM ranked_books
WHERE is_most_reviewed
ORDER BY review_count, book_id
