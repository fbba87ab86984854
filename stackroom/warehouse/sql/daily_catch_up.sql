SELECT entity, id, arg_max(time, batch_date) AS record_create_timestamp, arg_max(row_count, batch_date) AS row_count,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM staged_by_batch
GROUP BY entity, id
