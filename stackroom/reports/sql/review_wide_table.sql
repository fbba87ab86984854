SELECT review_id, user_id, book_id, author_id, review_rating, record_create_timestamp,
    title, publisher, name, user_display_name
FROM current_reviews
LEFT JOIN (SELECT book_id, max(title) AS title, max(publisher) AS publisher FROM stored_books GROUP BY ALL) USING (book_id)
LEFT JOIN (SELECT author_id, max(name) AS name FROM stored_authors GROUP BY ALL) USING (author_id)
LEFT JOIN (SELECT user_id, max(user_display_name) AS user_display_name FROM stored_users GROUP BY ALL) USING (user_id)
