-- The outer joins give an empty table one row of nulls, which names its columns and is not counted.
WITH documents(table_name, id, document) AS (
    SELECT 'authors', author_id, to_json(stored_authors) FROM range(1) LEFT JOIN stored_authors ON true
    UNION ALL SELECT 'reviews', review_id, to_json(stored_reviews) FROM range(1) LEFT JOIN stored_reviews ON true
    UNION ALL SELECT 'books', book_id, to_json(stored_books) FROM range(1) LEFT JOIN stored_books ON true
    UNION ALL SELECT 'users', user_id, to_json(stored_users) FROM range(1) LEFT JOIN stored_users ON true
),
cells AS (
    SELECT table_name, id, unnest(json_keys(document)) AS column_name,
        generate_subscripts(json_keys(document), 1)::INT AS position, unnest(document -> '$.*') AS value
    FROM documents
)
SELECT table_name, column_name, position, count(id) AS row_count,
    count(id) - count(value ->> '$') AS null_count,
    coalesce(sum(strlen(value ->> '$')) FILTER (
        json_type(value) = 'VARCHAR'
        AND column_name NOT IN ('review_added_date', 'review_updated_date', 'record_create_timestamp')
    ), 0)::BIGINT AS total_bytes
FROM cells
GROUP BY ALL
