SELECT title, name AS author, writer.average_rating AS average_rating_author,
    book.average_rating AS average_rating_book, ratings_count AS ratings_count_book
FROM stored_books AS book JOIN stored_authors AS writer ON authors = author_id
WHERE book.average_rating > 3.5 AND NOT isnan(book.average_rating)
    AND writer.average_rating > 3.5 AND NOT isnan(writer.average_rating)
