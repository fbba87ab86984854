WITH records AS (
    SELECT entity, fields[1]::BIGINT AS id, fields[-1]::TIMESTAMP AS record_create_timestamp, batch_date
    FROM landed_records WHERE verdict = 'accepted' AND fields[1] IS NOT NULL AND fields[-1] IS NOT NULL
)
SELECT entity, id, record_create_timestamp, count(*) AS row_count, batch_date
FROM records
GROUP BY entity, id, record_create_timestamp, batch_date
QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY batch_date DESC, record_create_timestamp DESC) = 1
