WITH neighbours AS (
    SELECT a.book_id AS read_book, b.book_id, count(*) AS shared
    FROM links AS a JOIN links AS b ON a.user_id = b.user_id AND a.book_id != b.book_id
    GROUP BY a.book_id, b.book_id
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id) <= 20
),
candidates AS (
    SELECT user_id, neighbours.book_id, sum(shared)::BIGINT AS score
    FROM links JOIN neighbours ON links.book_id = read_book
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id))::INT AS rank, book_id, score
FROM candidates ANTI JOIN links USING (user_id, book_id)
QUALIFY rank <= 10
