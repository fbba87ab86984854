WITH
-- The newest version of each record, ties included.
current_authors AS (
    SELECT * EXCLUDE (batch_date) FROM raw_authors WHERE author_id IS NOT NULL
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY author_id)
),
current_reviews AS (
    SELECT * EXCLUDE (batch_date) FROM raw_reviews WHERE review_id IS NOT NULL
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY review_id)
),
current_books AS (
    SELECT * EXCLUDE (batch_date) FROM raw_books WHERE book_id IS NOT NULL
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY book_id)
),
current_users AS (
    SELECT * EXCLUDE (batch_date) FROM raw_users WHERE user_id IS NOT NULL
    QUALIFY record_create_timestamp = max(record_create_timestamp) OVER (PARTITION BY user_id)
),

-- Every version, cleaned.
review_dates AS (
    SELECT text, try_strptime(words[6] || ' ' || words[2] || ' ' || words[3] || ' ' || words[4], '%Y %b %d %H:%M:%S') AS time
    FROM (
        SELECT text, regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS words
        FROM (SELECT review_added_date AS text FROM raw_reviews UNION SELECT review_updated_date FROM raw_reviews)
    )
),
clean_authors AS (
    SELECT * REPLACE (
        nullif(array_to_string(regexp_extract_all(name, '[^\pZ\t-\r\x1c-\x1f\x85]+'), ' '), '') AS name,
        nullif(role, '') AS role,
        nullif(profile_url, '') AS profile_url
    ) FROM raw_authors
),
clean_reviews AS (
    SELECT raw_reviews.* REPLACE (
        nullif(review_text, '') AS review_text,
        nullif(spoiler_state, '') AS spoiler_state,
        nullif(review_url, '') AS review_url,
        added.time AS review_added_date,
        updated.time AS review_updated_date
    ) FROM raw_reviews
    LEFT JOIN review_dates AS added ON added.text = review_added_date
    LEFT JOIN review_dates AS updated ON updated.text = review_updated_date
),
clean_books AS (
    SELECT * REPLACE (
        nullif(title, '') AS title,
        nullif(title_without_series, '') AS title_without_series,
        nullif(image_url, '') AS image_url,
        nullif(book_url, '') AS book_url,
        nullif(format, '') AS format,
        nullif(edition_information, '') AS edition_information,
        nullif(publisher, '') AS publisher,
        nullif(description, '') AS description
    ) FROM raw_books
),
clean_users AS (
    SELECT * REPLACE (
        nullif(user_name, '') AS user_name,
        nullif(user_display_name, '') AS user_display_name,
        nullif(location, '') AS location,
        nullif(profile_link, '') AS profile_link,
        nullif(uri, '') AS uri,
        nullif(user_image_url, '') AS user_image_url,
        nullif(small_image_url, '') AS small_image_url
    ) FROM raw_users
),

-- The warehouse after one load of everything.
stored_authors AS (
    SELECT * EXCLUDE (batch_date) FROM clean_authors SEMI JOIN current_authors USING (author_id, record_create_timestamp)
),
stored_reviews AS (
    SELECT * EXCLUDE (batch_date) FROM clean_reviews SEMI JOIN current_reviews USING (review_id, record_create_timestamp)
),
stored_books AS (
    SELECT * EXCLUDE (batch_date) FROM clean_books SEMI JOIN current_books USING (book_id, record_create_timestamp)
),
stored_users AS (
    SELECT * EXCLUDE (batch_date) FROM clean_users SEMI JOIN current_users USING (user_id, record_create_timestamp)
),

-- All delivered rows, and what each daily batch stages of them.
arrivals(entity, id, time, batch_date) AS (
    SELECT 'authors', author_id, record_create_timestamp, batch_date FROM raw_authors
    UNION ALL SELECT 'reviews', review_id, record_create_timestamp, batch_date FROM raw_reviews
    UNION ALL SELECT 'books', book_id, record_create_timestamp, batch_date FROM raw_books
    UNION ALL SELECT 'users', user_id, record_create_timestamp, batch_date FROM raw_users
),
staged_by_batch AS (
    SELECT entity, id, batch_date, time, count(*) AS row_count
    FROM arrivals WHERE id IS NOT NULL
    GROUP BY entity, id, batch_date, time
    QUALIFY time = max(time) OVER (PARTITION BY entity, id, batch_date)
),

-- Authors and books ranked within the two report windows.
standings AS (
    SELECT *,
        row_number() OVER (PARTITION BY window_start, subject ORDER BY review_count DESC, id NULLS LAST) <= 10
            AS is_most_reviewed,
        row_number() OVER (PARTITION BY window_start, subject ORDER BY round(mean_rating, 6) DESC NULLS FIRST, id NULLS LAST) <= 10
            AS is_best_rated
    FROM (
        SELECT window_start, subject, id, count(*) AS review_count,
            avg(review_rating) FILTER (NOT isnan(review_rating)) AS mean_rating
        FROM (SELECT *, unnest(['authors', 'books']) AS subject, unnest([author_id, book_id]) AS id FROM current_reviews)
        JOIN (VALUES (DATE '2024-04-01', DATE '2024-04-30'), (DATE '2024-05-01', DATE '2024-05-31')) AS windows(window_start, window_end)
            ON record_create_timestamp > window_start AND record_create_timestamp < window_end
        GROUP BY ALL
    )
),
listed_ids AS (
    SELECT window_start, id, entry.*
    FROM (
        SELECT window_start, id, unnest([
            {table_name: 'popular_' || subject || '_review_count', is_listed: is_most_reviewed,
             row_count: copies, review_count: review_count, mean_rating: NULL},
            {table_name: 'popular_' || subject || '_average_rating', is_listed: is_best_rated,
             row_count: copies, review_count: NULL, mean_rating: mean_rating},
            {table_name: 'best_' || subject, is_listed: is_most_reviewed AND is_best_rated,
             row_count: copies * copies, review_count: review_count, mean_rating: mean_rating}
        ]) AS entry
        FROM standings
        JOIN (
            SELECT 'authors' AS subject, author_id AS id, count(*) AS copies FROM current_authors GROUP BY ALL
            UNION ALL SELECT 'books', book_id, count(*) FROM current_books GROUP BY ALL
        ) USING (subject, id)
    )
    WHERE entry.is_listed
),
ranked_authors AS (
    FROM stored_authors JOIN standings ON subject = 'authors' AND id = author_id AND window_start = '2024-05-01'
),
ranked_books AS (
    FROM stored_books JOIN standings ON subject = 'books' AND id = book_id AND window_start = '2024-05-01'
),

-- Who reviewed what.
links AS (
    SELECT DISTINCT user_id, book_id FROM current_reviews WHERE user_id IS NOT NULL AND book_id IS NOT NULL
),
rated_reviews AS (
    FROM current_reviews WHERE review_rating BETWEEN 0 AND 5
),
on_time_reviews AS (
    FROM raw_reviews WHERE batch_date - record_create_timestamp::DATE BETWEEN 0 AND 7
),

-- The records of the landed files. A letter of `types` is a field's type:
-- bigint (L), int (I), smallint (H), double (D), boolean (B), timestamp (T) or text (S).
file_kinds(file_name, entity, types) AS (
    VALUES
        ('author.csv', 'authors', 'LSSSDIIT'),
        ('reviews.csv', 'reviews', 'LLLLSDIBSSSIIST'),
        ('book.csv', 'books', 'LSSSSISSSHHHDISLHT'),
        ('user.csv', 'users', 'LSSSSSSSBT')
),
landed_fields AS (
    SELECT file_id, batch_date, entity, types, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, batch_date, entity, types,
            unnest(regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
        FROM landing_files JOIN file_kinds USING (file_name)
    )
),
landed_records AS MATERIALIZED (
    SELECT file_id, batch_date, entity, fields, CASE
        WHEN len(fields) != len(types) THEN 'wrong_width'
        WHEN list_bool_and([
            field IS NULL OR CASE types[place]
                WHEN 'L' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN 'I' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS INT) IS NOT NULL
                WHEN 'H' THEN field SIMILAR TO '-?\d+' AND try_cast(field AS SMALLINT) IS NOT NULL
                WHEN 'D' THEN field SIMILAR TO '-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'
                WHEN 'B' THEN lower(field) IN ('true', 'false')
                WHEN 'T' THEN field SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                    AND try_cast(field AS TIMESTAMP) IS NOT NULL
                ELSE true
            END
            FOR field, place IN fields
        ]) THEN 'accepted'
        ELSE 'bad_value'
    END AS verdict
    FROM landed_fields
)
