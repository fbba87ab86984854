SELECT review_id, reviews.book_id, review_rating, record_create_timestamp, book_version, book_rating, book_ratings_count
FROM current_reviews AS reviews
ASOF LEFT JOIN (
    SELECT book_id, record_create_timestamp AS book_version, max(average_rating) AS book_rating,
        max(ratings_count) AS book_ratings_count
    FROM raw_books WHERE record_create_timestamp IS NOT NULL GROUP BY ALL
) AS versions ON reviews.book_id = versions.book_id AND record_create_timestamp >= book_version
