SELECT file_id, entity, count(verdict) AS records,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
    count(*) FILTER (verdict = 'bad_value') AS bad_value,
    count(*) FILTER (verdict = 'accepted') AS accepted
FROM landing_files JOIN file_kinds USING (file_name) LEFT JOIN landed_records USING (file_id, entity)
GROUP BY ALL
