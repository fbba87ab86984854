WITH batches AS (
    SELECT staged.entity, staged.batch_date,
        count(*) FILTER (stored.time IS NULL) AS inserted_ids,
        count(*) FILTER (staged.time > stored.time) AS newer_ids,
        count(*) FILTER (staged.time = stored.time) AS same_ids,
        count(*) FILTER (staged.time < stored.time) AS older_ids,
        coalesce(sum(stored.row_count), 0)::BIGINT AS deleted_rows,
        sum(staged.row_count)::BIGINT AS inserted_rows
    FROM staged_by_batch AS staged
    ASOF LEFT JOIN staged_by_batch AS stored
        ON staged.entity = stored.entity AND staged.id = stored.id AND staged.batch_date > stored.batch_date
    GROUP BY ALL
)
SELECT *, sum(inserted_rows - deleted_rows) OVER (PARTITION BY entity ORDER BY batch_date)::BIGINT AS stored_rows
FROM batches
