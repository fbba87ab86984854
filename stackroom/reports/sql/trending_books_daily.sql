WITH dated AS (
    SELECT book_id, record_create_timestamp::DATE AS reviewed_on FROM current_reviews WHERE book_id IS NOT NULL
),
weeks AS (
    SELECT day, book_id,
        count(*) FILTER (day - reviewed_on < 7) AS this_week, count(*) FILTER (day - reviewed_on >= 7) AS last_week
    FROM dated JOIN (SELECT DISTINCT reviewed_on AS day FROM dated) ON reviewed_on BETWEEN day - 13 AND day
    GROUP BY day, book_id
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY this_week - last_week DESC, book_id))::INT AS rank,
    book_id, this_week, last_week
FROM weeks
WHERE this_week > last_week
QUALIFY rank <= 10
