SELECT file_id, batch_date, file_name, strlen(content) AS size_bytes, entity
FROM landing_files LEFT JOIN file_kinds USING (file_name)
