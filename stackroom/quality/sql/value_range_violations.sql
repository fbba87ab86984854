WITH verdicts AS (
    SELECT 'authors' AS entity, author_id AS id,
        average_rating BETWEEN 0 AND 5 AS average_rating,
        rating_count >= 0 AS rating_count,
        text_review_count >= 0 AS text_review_count
    FROM current_authors
    UNION ALL BY NAME
    SELECT 'reviews' AS entity, review_id AS id,
        review_rating BETWEEN 0 AND 5 AS review_rating,
        review_votes >= 0 AS review_votes,
        review_read_count >= 0 AS review_read_count,
        comments_count >= 0 AS comments_count
    FROM current_reviews
    UNION ALL BY NAME
    SELECT 'books' AS entity, book_id AS id,
        average_rating BETWEEN 0 AND 5 AS average_rating,
        ratings_count >= 0 AS ratings_count,
        num_pages > 0 AS num_pages,
        publication_day BETWEEN 1 AND CASE
            WHEN publication_year BETWEEN 1900 AND 2100 AND publication_month BETWEEN 1 AND 12
                THEN day(last_day(make_date(publication_year, publication_month, 1)))
            ELSE 31
        END AS publication_day,
        publication_year BETWEEN 1900 AND 2100 AS publication_year,
        publication_month BETWEEN 1 AND 12 AS publication_month
    FROM current_books
)
SELECT entity, id, column_name, count(*) AS row_count
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (entity, id)) INTO NAME column_name VALUE is_valid)
WHERE NOT is_valid
GROUP BY ALL
