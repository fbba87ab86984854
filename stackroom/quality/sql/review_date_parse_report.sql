SELECT batch_date, column_name,
    count(*) FILTER (coalesce(text, '') = '') AS missing,
    count(time) AS parsed,
    count(*) FILTER (text != '' AND time IS NULL) AS rejected,
    min(time) AS earliest,
    max(time) AS latest
FROM (
    SELECT batch_date, unnest(['review_added_date', 'review_updated_date']) AS column_name,
        unnest([review_added_date, review_updated_date]) AS text
    FROM raw_reviews
) LEFT JOIN review_dates USING (text)
GROUP BY ALL
