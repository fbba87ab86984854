WITH staged AS (
    SELECT id, time::DATE AS record_date, batch_date >= '2024-06-30' AS is_added
    FROM arrivals WHERE entity = 'reviews' AND id IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY id, is_added)
),
fates AS (
    SELECT *, NOT is_added AND bool_or(is_added) OVER (PARTITION BY id) AS is_removed FROM staged
)
SELECT record_date,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_removed) AS rows_removed,
    count(*) FILTER (is_added) AS rows_added,
    count(*) FILTER (NOT is_removed) AS row_count
FROM fates
GROUP BY record_date
