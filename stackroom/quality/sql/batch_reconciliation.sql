WITH classes AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN time IS NULL THEN 'no_time'
        WHEN time < max(time) OVER (PARTITION BY entity, batch_date, id) THEN 'superseded'
        ELSE 'staged'
    END AS class
    FROM arrivals
)
SELECT entity, batch_date, count(*) AS landed,
    count(*) FILTER (class = 'no_id') AS no_id,
    count(*) FILTER (class = 'no_time') AS no_time,
    count(*) FILTER (class = 'superseded') AS superseded,
    count(*) FILTER (class = 'staged') AS staged,
    count(DISTINCT id) FILTER (class = 'staged') AS staged_ids
FROM classes
GROUP BY ALL
