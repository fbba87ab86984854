SELECT book_id, count(*) AS rated_count, avg(review_rating) AS mean_rating, median(review_rating) AS median_rating,
    count(*) FILTER (review_rating <= 1) AS stars_1,
    count(*) FILTER (review_rating > 1 AND review_rating <= 2) AS stars_2,
    count(*) FILTER (review_rating > 2 AND review_rating <= 3) AS stars_3,
    count(*) FILTER (review_rating > 3 AND review_rating <= 4) AS stars_4,
    count(*) FILTER (review_rating > 4) AS stars_5
FROM rated_reviews
WHERE book_id IS NOT NULL
GROUP BY book_id
