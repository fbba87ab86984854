WITH calendar AS (
    SELECT entity, unnest(
        generate_series((SELECT min(batch_date) FROM arrivals), (SELECT max(batch_date) FROM arrivals), INTERVAL 1 DAY)
    )::DATE AS batch_date
    FROM (SELECT DISTINCT entity FROM arrivals)
),
volumes AS (
    SELECT entity, batch_date, count(arrivals.entity) AS row_count
    FROM calendar LEFT JOIN arrivals USING (entity, batch_date)
    GROUP BY entity, batch_date
),
compared AS (
    SELECT *, (
        SELECT median(row_count) FROM (
            FROM volumes AS earlier
            WHERE earlier.entity = volumes.entity AND earlier.batch_date < volumes.batch_date AND earlier.row_count > 0
            ORDER BY earlier.batch_date DESC LIMIT 7
        )
    ) AS usual_rows
    FROM volumes
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS verdict
FROM compared
