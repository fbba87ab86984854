SELECT author_id,
    max(average_rating) FILTER (average_rating BETWEEN 0 AND 5) AS stated_rating,
    (SELECT count(DISTINCT book_id) FROM current_books WHERE authors = author.author_id) AS book_count,
    (SELECT count(*) FROM current_reviews WHERE author_id = author.author_id) AS review_count,
    (SELECT count(DISTINCT user_id) FROM current_reviews WHERE author_id = author.author_id) AS reader_count,
    (SELECT avg(review_rating) FROM rated_reviews WHERE author_id = author.author_id) AS mean_rating,
    (
        SELECT coalesce(sum(review_votes), 0)::BIGINT
        FROM current_reviews WHERE author_id = author.author_id AND review_votes > 0
    ) AS total_votes
FROM current_authors AS author
GROUP BY author_id
