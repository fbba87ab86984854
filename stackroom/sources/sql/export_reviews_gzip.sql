SELECT * REPLACE (
    nullif(review_text, '') AS review_text,
    nullif(spoiler_state, '') AS spoiler_state,
    nullif(review_added_date, '') AS review_added_date,
    nullif(review_updated_date, '') AS review_updated_date,
    nullif(review_url, '') AS review_url
)
FROM current_reviews
