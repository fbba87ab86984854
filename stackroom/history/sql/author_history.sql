WITH states AS (
    SELECT author_id, record_create_timestamp AS valid_from,
        {name: max(name), role: max(role), average_rating: max(average_rating)} AS state
    FROM clean_authors
    WHERE author_id IS NOT NULL AND record_create_timestamp IS NOT NULL
    GROUP BY author_id, record_create_timestamp
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY author_id ORDER BY valid_from)
)
SELECT author_id, (row_number() OVER periods)::INT AS version, state.*, valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM states
WINDOW periods AS (PARTITION BY author_id ORDER BY valid_from)
