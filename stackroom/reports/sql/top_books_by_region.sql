SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, book_id))::INT AS rank,
    book_id, count(*) AS reader_count
FROM links
JOIN (
    SELECT user_id, max(lower(trim(string_split(location, chr(10))[-1], ' '))) AS region
    FROM current_users GROUP BY user_id
) USING (user_id)
WHERE region != ''
GROUP BY region, book_id
QUALIFY rank <= 10
