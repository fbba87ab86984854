SELECT entity, batch_date,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict != 'accepted') AS rejected,
    count(DISTINCT try_cast(fields[1] AS BIGINT)) FILTER (verdict = 'accepted') AS id_count
FROM landed_records
GROUP BY ALL
