WITH staged AS (
    SELECT entity, id, if(batch_date < '2024-05-15', 1, 2) AS staged_in
    FROM arrivals WHERE id IS NOT NULL
    QUALIFY time = max(time) OVER (PARTITION BY entity, id, staged_in)
),
fates AS (
    SELECT *, staged_in < max(staged_in) OVER (PARTITION BY entity, id) AS is_replaced FROM staged
)
SELECT load_no, entity,
    count(*) FILTER (staged_in = load_no) AS staged_rows,
    count(*) FILTER (staged_in < load_no AND is_replaced) AS deleted_rows,
    count(*) FILTER (staged_in = load_no OR staged_in < load_no AND NOT is_replaced) AS stored_rows
FROM (SELECT entity, unnest([1, 2]) AS load_no FROM file_kinds) LEFT JOIN fates USING (entity)
GROUP BY load_no, entity
