WITH vectors AS (
    SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY book_id)) AS norm
    FROM (SELECT user_id, book_id, avg(review_rating) AS rating FROM rated_reviews WHERE user_id IS NOT NULL GROUP BY ALL)
    QUALIFY norm > 0
),
cosines AS (
    SELECT a.book_id, b.book_id AS similar_book_id, count(*) AS shared_raters,
        sum(a.rating * b.rating / (a.norm * b.norm)) AS similarity
    FROM vectors AS a JOIN vectors AS b ON a.user_id = b.user_id AND a.book_id != b.book_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT book_id,
    (row_number() OVER (PARTITION BY book_id ORDER BY round(similarity, 6) DESC, similar_book_id))::INT AS rank,
    similar_book_id, shared_raters, similarity
FROM cosines
QUALIFY rank <= 10
