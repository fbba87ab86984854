SELECT entity AS table_name, time::DATE AS record_date, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (FROM arrivals WHERE id IS NOT NULL QUALIFY time = max(time) OVER (PARTITION BY entity, id))
GROUP BY ALL
