WITH cells AS (
    SELECT book_id, record_create_timestamp AS changed_at,
        unnest(['title', 'format', 'publisher', 'num_pages', 'authors']) AS column_name,
        unnest([max(title), max(format), max(publisher), max(num_pages)::VARCHAR, max(authors)::VARCHAR]) AS new_value
    FROM raw_books
    WHERE book_id IS NOT NULL AND record_create_timestamp IS NOT NULL
    GROUP BY book_id, record_create_timestamp
)
SELECT book_id, changed_at, column_name, lag(new_value) OVER versions AS old_value, new_value
FROM cells
WINDOW versions AS (PARTITION BY book_id, column_name ORDER BY changed_at)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
