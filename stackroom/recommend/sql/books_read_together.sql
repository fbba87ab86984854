WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS readers FROM links
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared_readers,
    count(*) / (a.readers + b.readers - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT user_id) FROM links) / (a.readers * b.readers) AS lift
FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.readers, b.readers
HAVING count(*) >= 3
