SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY review_votes DESC NULLS LAST, review_id))::INT AS rank,
    review_id, review_votes, review_text
FROM (
    FROM current_reviews
    WHERE book_id IS NOT NULL AND review_text != '' AND NOT coalesce(spoiler_flag, false)
    QUALIFY row_number() OVER (PARTITION BY book_id, review_id ORDER BY review_votes DESC NULLS LAST, review_text DESC) = 1
)
QUALIFY rank <= 3
