SELECT review_id, book_id, review_rating, record_create_timestamp, book_rating, author_rating
FROM raw_reviews
JOIN (
    SELECT book_id, max(book.average_rating) AS book_rating, max(writer.average_rating) AS author_rating
    FROM current_books AS book JOIN current_authors AS writer ON authors = author_id
    WHERE book.average_rating > 3.5 AND NOT isnan(book.average_rating)
        AND writer.average_rating > 3.5 AND NOT isnan(writer.average_rating)
    GROUP BY book_id
) USING (book_id)
