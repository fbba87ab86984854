WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT 'user' AS node_type, user_id AS node_id, 'book' AS to_type, book_id AS to_id FROM links
    UNION ALL SELECT 'book', book_id, 'user', user_id FROM links
),
scores AS (
    SELECT 0 AS step, node_type, node_id, count(*) AS degree, count(*) OVER () AS nodes, 1 / nodes AS score
    FROM arcs GROUP BY node_type, node_id
    UNION ALL
    SELECT step + 1, to_type, to_id, count(*), nodes, 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (node_type, node_id)
    WHERE step < 10
    GROUP BY step, to_type, to_id, nodes
)
SELECT node_type, node_id, degree, score FROM scores WHERE step = 10
