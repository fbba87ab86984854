WITH RECURSIVE reached(book_id, hops) USING KEY (book_id) AS (
    (SELECT book_id, 0 FROM links GROUP BY book_id ORDER BY count(*) DESC, book_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT b.book_id, hops + 1
    FROM reached JOIN links AS a USING (book_id) JOIN links AS b USING (user_id)
    WHERE b.book_id NOT IN (SELECT book_id FROM recurring.reached)
)
SELECT book_id, count(*) AS reader_count, hops
FROM links LEFT JOIN reached USING (book_id)
GROUP BY book_id, hops
