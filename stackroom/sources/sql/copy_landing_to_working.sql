SELECT file_id, batch_date, file_name, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM landing_files JOIN file_kinds USING (file_name)
