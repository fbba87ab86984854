WITH cells AS (
    SELECT 'authors' AS entity, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_authors)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_reviews)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'books', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_books)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT entity, column_name, count(cells.entity) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(DISTINCT text) AS distinct_count
FROM (SELECT table_name[5:] AS entity, column_name FROM information_schema.columns WHERE table_name LIKE 'raw_%')
LEFT JOIN cells USING (entity, column_name)
WHERE column_name != 'batch_date'
GROUP BY entity, column_name
