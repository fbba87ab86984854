WITH loads AS (
    SELECT entity, id, batch_date >= '2024-05-15' AS is_second,
        id IS NOT NULL AND time = max(time) OVER (PARTITION BY entity, id, is_second) AS is_staged
    FROM arrivals
),
fates AS (
    SELECT *, is_staged AND is_second = bool_or(is_staged AND is_second) OVER (PARTITION BY entity, id) AS is_stored
    FROM loads
),
counts AS (
    SELECT entity, count(is_second) AS landing, count(*) FILTER (is_second) AS working,
        count(*) FILTER (is_second AND is_staged) AS processed, processed AS staging,
        count(*) FILTER (is_stored) AS warehouse
    FROM file_kinds LEFT JOIN fates USING (entity)
    GROUP BY entity
)
SELECT zone, entity, row_count FROM counts UNPIVOT (row_count FOR zone IN (landing, working, processed, staging, warehouse))
