WITH delays AS (
    SELECT entity, (batch_date - time::DATE)::INT AS lag_days, EXISTS (
        FROM arrivals AS other
        WHERE other.entity = late.entity AND other.id = late.id
            AND other.time > late.time AND other.batch_date < late.batch_date
    ) AS is_overtaken
    FROM arrivals AS late
    WHERE time IS NOT NULL
)
SELECT entity, lag_days, count(*) AS row_count, count(*) FILTER (is_overtaken) AS overtaken,
    sum(count(*)) OVER (PARTITION BY entity ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY entity)
        AS cumulative_share
FROM delays
GROUP BY entity, lag_days
