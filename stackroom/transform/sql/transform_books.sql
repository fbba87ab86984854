SELECT * FROM stored_books
