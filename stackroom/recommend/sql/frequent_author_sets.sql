WITH baskets AS MATERIALIZED (
    SELECT *, count(DISTINCT user_id) OVER () AS all_readers
    FROM (SELECT DISTINCT user_id, author_id FROM current_reviews WHERE user_id IS NOT NULL AND author_id IS NOT NULL)
),
pairs AS MATERIALIZED (
    SELECT one.user_id, one.all_readers, one.author_id AS a, two.author_id AS b
    FROM baskets AS one JOIN baskets AS two ON one.user_id = two.user_id AND one.author_id < two.author_id
    QUALIFY count(*) OVER (PARTITION BY a, b) >= greatest(5, one.all_readers / 500)
),
triples AS MATERIALIZED (
    SELECT one.*, two.b AS c
    FROM pairs AS one JOIN pairs AS two ON one.user_id = two.user_id AND one.a = two.a AND one.b < two.b
    QUALIFY count(*) OVER (PARTITION BY one.a, one.b, two.b) >= greatest(5, one.all_readers / 500)
),
quadruples AS (
    SELECT one.*, two.c AS d
    FROM triples AS one
    JOIN triples AS two ON one.user_id = two.user_id AND one.a = two.a AND one.b = two.b AND one.c < two.c
    QUALIFY count(*) OVER (PARTITION BY one.a, one.b, one.c, two.c) >= greatest(5, one.all_readers / 500)
)
SELECT author_ids, set_size, count(*) AS reader_count, count(*) / all_readers AS support
FROM (
    SELECT concat_ws(',', a, b) AS author_ids, 2 AS set_size, all_readers FROM pairs
    UNION ALL SELECT concat_ws(',', a, b, c), 3, all_readers FROM triples
    UNION ALL SELECT concat_ws(',', a, b, c, d), 4, all_readers FROM quadruples
)
GROUP BY author_ids, set_size, all_readers
