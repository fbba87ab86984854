WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT 'user' AS node_type, user_id AS node_id, 'book' AS to_type, book_id AS to_id FROM links
    UNION ALL SELECT 'book', book_id, 'user', user_id FROM links
),
labels(node_type, node_id, component_id) USING KEY (node_type, node_id) AS (
    SELECT DISTINCT 'book', book_id, book_id FROM links
    UNION ALL
    SELECT to_type, to_id, min(changed.component_id)
    FROM labels AS changed
    JOIN arcs USING (node_type, node_id)
    LEFT JOIN recurring.labels AS known ON known.node_type = to_type AND known.node_id = to_id
    WHERE known.component_id IS NULL OR changed.component_id < known.component_id
    GROUP BY to_type, to_id
)
SELECT *,
    count(*) FILTER (node_type = 'book') OVER (PARTITION BY component_id) AS component_books,
    count(*) FILTER (node_type = 'user') OVER (PARTITION BY component_id) AS component_users
FROM labels
